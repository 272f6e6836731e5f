-- Transactions on user 2's accounts.
SELECT t.* FROM ledger_transactions t WHERE t.account_id IN (SELECT id FROM accounts WHERE user_id = 2)
