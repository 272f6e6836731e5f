-- User 2's expenses dated in 2025, enriched, newest first.
SELECT t.*,
       CASE WHEN c.id IS NULL THEN NULL ELSE {'id': c.id, 'name': c.name, 'type': c.type} END AS category,
       CASE WHEN a.id IS NULL THEN NULL ELSE {'id': a.id, 'name': a.name, 'type': a.type, 'user_id': a.user_id} END AS account
FROM ledger_transactions t
JOIN accounts a ON a.id = t.account_id AND a.user_id = 2
LEFT JOIN categories c ON c.id = t.category_id
WHERE t.type = 'expense' AND t.transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
ORDER BY t.transaction_date DESC, t.id DESC
