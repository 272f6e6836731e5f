-- Transactions with nested category and account objects (null when unmatched).
SELECT t.*,
       CASE WHEN c.id IS NULL THEN NULL ELSE {'id': c.id, 'name': c.name, 'type': c.type} END AS category,
       CASE WHEN a.id IS NULL THEN NULL ELSE {'id': a.id, 'name': a.name, 'type': a.type, 'user_id': a.user_id} END AS account
FROM ledger_transactions t
LEFT JOIN categories c ON c.id = t.category_id
LEFT JOIN accounts a ON a.id = t.account_id
