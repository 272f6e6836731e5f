-- Every unique-key, foreign-key, declared-rule and category-rule break of the ledger, once per (table, id, rule).
WITH uniq AS (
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
), orphans AS (
SELECT 'accounts' AS table_name, id, 'account_user' AS rule FROM accounts
WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'ledger_transactions', id, 'transaction_account' FROM ledger_transactions
WHERE account_id NOT IN (SELECT id FROM accounts)
UNION ALL
SELECT 'ledger_transactions', id, 'transaction_category' FROM ledger_transactions
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
), declared AS (
SELECT 'users' AS table_name, id, 'name_null' AS rule FROM users WHERE name IS NULL
UNION ALL SELECT 'users', id, 'name_length' FROM users WHERE length(name) > 100
UNION ALL SELECT 'users', id, 'email_length' FROM users WHERE length(email) > 255
UNION ALL SELECT 'users', id, 'role_check' FROM users WHERE role IS NULL OR role NOT IN ('user', 'admin')
UNION ALL SELECT 'users', id, 'created_at_null' FROM users WHERE created_at IS NULL
UNION ALL SELECT 'accounts', id, 'name_null' FROM accounts WHERE name IS NULL
UNION ALL SELECT 'accounts', id, 'name_length' FROM accounts WHERE length(name) > 100
UNION ALL SELECT 'accounts', id, 'type_check' FROM accounts WHERE type IS NULL OR type NOT IN ('cash', 'bank', 'e-wallet')
UNION ALL SELECT 'accounts', id, 'created_at_null' FROM accounts WHERE created_at IS NULL
UNION ALL SELECT 'categories', id, 'name_length' FROM categories WHERE length(name) > 60
UNION ALL SELECT 'categories', id, 'type_check' FROM categories WHERE type IS NULL OR type NOT IN ('income', 'expense')
UNION ALL SELECT 'ledger_transactions', id, 'type_check' FROM ledger_transactions WHERE type IS NULL OR type NOT IN ('income', 'expense', 'transfer')
UNION ALL SELECT 'ledger_transactions', id, 'amount_check' FROM ledger_transactions WHERE amount IS NULL OR amount <= 0
UNION ALL SELECT 'ledger_transactions', id, 'category_required_check' FROM ledger_transactions WHERE (type = 'transfer') <> (category_id IS NULL)
), category AS (
SELECT * FROM (
  SELECT t.id, t.account_id, t.category_id, t.type,
         CASE WHEN t.type = 'transfer' AND t.category_id IS NOT NULL THEN 'transfer_has_category'
              WHEN t.type <> 'transfer' AND t.category_id IS NULL THEN 'category_required'
              WHEN t.category_id IS NOT NULL AND c.id IS NULL THEN 'category_not_found'
              WHEN c.type <> t.type THEN 'category_type_mismatch' END AS rule
  FROM ledger_transactions t LEFT JOIN categories c ON c.id = t.category_id
) WHERE rule IS NOT NULL
)
SELECT DISTINCT table_name, id, rule FROM (
  SELECT table_name, id, 'unique_' || key_name AS rule FROM uniq
  UNION ALL SELECT table_name, id, rule FROM orphans
  UNION ALL SELECT table_name, id, rule FROM declared
  UNION ALL SELECT 'ledger_transactions', id, rule FROM category
)
