-- Accounts of user 2 (an ordinary user).
SELECT * FROM accounts WHERE user_id = 2 ORDER BY id
