-- Rows sharing a unique key value with a lower id (or a repeated transaction id).
SELECT 'users' AS table_name, id, 'email' AS key_name, MIN(id) OVER (PARTITION BY email) AS kept_id
FROM users QUALIFY id <> kept_id
UNION ALL
SELECT 'accounts', id, 'user_id_name', MIN(id) OVER (PARTITION BY user_id, name) AS kept_id
FROM accounts QUALIFY id <> kept_id
UNION ALL
SELECT 'categories', id, 'name_type', MIN(id) OVER (PARTITION BY name, type) AS kept_id
FROM categories QUALIFY id <> kept_id
UNION ALL
SELECT 'ledger_transactions', id, 'id', id
FROM ledger_transactions QUALIFY ROW_NUMBER() OVER (PARTITION BY id) > 1
