-- Rows whose foreign key names no parent.
SELECT 'accounts' AS table_name, id, 'account_user' AS rule FROM accounts
WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'ledger_transactions', id, 'transaction_account' FROM ledger_transactions
WHERE account_id NOT IN (SELECT id FROM accounts)
UNION ALL
SELECT 'ledger_transactions', id, 'transaction_category' FROM ledger_transactions
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
