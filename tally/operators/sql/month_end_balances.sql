-- Every account crossed with the months from its first movement to the last month of all.
WITH months AS (
  SELECT a.id AS account_id, UNNEST(generate_series(
           date_trunc('month', (SELECT MIN(t.transaction_date) FROM ledger_transactions t WHERE t.account_id = a.id)),
           date_trunc('month', (SELECT MAX(transaction_date) FROM ledger_transactions)), INTERVAL 1 MONTH)) AS m
  FROM accounts a
), sums AS (
  SELECT m.account_id, m.m,
         COALESCE(SUM(t.amount) FILTER (t.type = 'income'), 0) AS inc,
         COALESCE(SUM(t.amount) FILTER (t.type = 'expense'), 0) AS exp
  FROM months m
  LEFT JOIN ledger_transactions t ON t.account_id = m.account_id AND date_trunc('month', t.transaction_date) = m.m
  GROUP BY ALL
)
SELECT account_id, strftime(m, '%Y-%m') AS month,
       CAST(SUM(inc - exp) OVER w - inc + exp AS DECIMAL(22,2)) AS opening_balance,
       CAST(inc AS DECIMAL(22,2)) AS total_income, CAST(exp AS DECIMAL(22,2)) AS total_expense,
       CAST(SUM(inc - exp) OVER w AS DECIMAL(22,2)) AS closing_balance
FROM sums WINDOW w AS (PARTITION BY account_id ORDER BY m)
