-- Every account's balance recalculated from history, with the correction.
WITH h AS (
  SELECT account_id, SUM(CASE type WHEN 'income' THEN amount WHEN 'expense' THEN -amount WHEN 'transfer' THEN 0 END) AS s, COUNT(*) AS n
  FROM ledger_transactions GROUP BY account_id
)
SELECT a.id AS account_id, a.balance AS previous_balance, CAST(COALESCE(h.s, 0) AS DECIMAL(12,2)) AS recalculated_balance,
       CAST(COALESCE(h.s, 0) - a.balance AS DECIMAL(23,2)) AS drift_corrected, COALESCE(h.n, 0) AS transaction_count
FROM accounts a LEFT JOIN h ON h.account_id = a.id
