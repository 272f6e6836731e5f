-- Accounts whose stored balance differs from the signed sum of their history.
WITH h AS (
  SELECT account_id, SUM(CASE type WHEN 'income' THEN amount WHEN 'expense' THEN -amount ELSE 0 END) AS s
  FROM ledger_transactions GROUP BY account_id
)
SELECT a.id, a.name, a.balance AS stored_balance, CAST(COALESCE(h.s, 0) AS DECIMAL(22,2)) AS computed_balance,
       CAST(a.balance - COALESCE(h.s, 0) AS DECIMAL(23,2)) AS drift
FROM accounts a LEFT JOIN h ON h.account_id = a.id
WHERE a.balance <> COALESCE(h.s, 0)
ORDER BY a.id
