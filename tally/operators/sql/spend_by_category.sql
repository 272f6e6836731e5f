-- Expense totals per category id; the average is rounded half away from zero in integer cents.
WITH per AS (
  SELECT c.id, c.name, COUNT(*) AS n, SUM(t.amount) AS total, MAX(t.amount) AS largest
  FROM ledger_transactions t JOIN categories c ON c.id = t.category_id
  WHERE t.type = 'expense'
  GROUP BY c.id, c.name
), cents AS (
  SELECT *, CAST(total * 100 AS HUGEINT) AS c100 FROM per
)
SELECT name AS category_name, n AS transaction_count, CAST(total AS DECIMAL(22,2)) AS total_spent,
       CAST((c100 // n + CASE WHEN 2 * abs(c100 % n) >= n THEN sign(c100) ELSE 0 END) * 0.01 AS DECIMAL(22,2)) AS average_spent,
       largest AS largest_single_expense
FROM cents
ORDER BY total DESC, id
