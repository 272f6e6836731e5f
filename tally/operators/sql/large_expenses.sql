-- Expenses strictly above 100000.00 dated in [2026-07-01, 2026-08-01).
SELECT id, account_id, category_id, amount, description, transaction_date
FROM ledger_transactions
WHERE type = 'expense' AND amount > 100000.00
  AND transaction_date >= DATE '2026-07-01' AND transaction_date < DATE '2026-08-01'
ORDER BY transaction_date DESC, amount DESC
