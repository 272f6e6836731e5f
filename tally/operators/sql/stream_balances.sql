-- Balance and row count per account over distinct rows (identical copies count once).
SELECT account_id,
       CAST(SUM(CASE type WHEN 'income' THEN amount WHEN 'expense' THEN -amount ELSE 0 END) AS DECIMAL(22,2)) AS balance,
       COUNT(*) AS transaction_count
FROM (SELECT DISTINCT * FROM ledger_transactions)
GROUP BY account_id
