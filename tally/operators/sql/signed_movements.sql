-- Every transaction with its signed effect.
SELECT *, CAST(CASE type WHEN 'income' THEN amount WHEN 'expense' THEN -amount WHEN 'transfer' THEN 0 END AS DECIMAL(12,2)) AS delta
FROM ledger_transactions
