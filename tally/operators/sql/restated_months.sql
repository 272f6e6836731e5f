-- Sums with and without the rows created after their month was over.
WITH booked AS (
  SELECT a.user_id, strftime(t.transaction_date, '%Y-%m') AS month, t.type, t.amount,
         t.created_at >= date_trunc('month', t.transaction_date) + INTERVAL 1 MONTH AS late
  FROM ledger_transactions t JOIN accounts a ON a.id = t.account_id JOIN users u ON u.id = a.user_id
  WHERE t.type IN ('income', 'expense')
)
SELECT user_id, month, COUNT(*) FILTER (late) AS late_count,
       CAST(COALESCE(SUM(amount) FILTER (type = 'income' AND NOT late), 0) AS DECIMAL(22,2)) AS closed_income,
       CAST(COALESCE(SUM(amount) FILTER (type = 'expense' AND NOT late), 0) AS DECIMAL(22,2)) AS closed_expense,
       CAST(COALESCE(SUM(amount) FILTER (type = 'income'), 0) AS DECIMAL(22,2)) AS current_income,
       CAST(COALESCE(SUM(amount) FILTER (type = 'expense'), 0) AS DECIMAL(22,2)) AS current_expense
FROM booked GROUP BY user_id, month HAVING COUNT(*) FILTER (late) > 0
