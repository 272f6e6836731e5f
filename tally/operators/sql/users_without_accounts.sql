-- Users owning no account.
SELECT u.id, u.name, u.email FROM users u
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = u.id)
ORDER BY u.id
