-- Stored rows breaking a declared check, not-null or length rule.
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
