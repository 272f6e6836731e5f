-- Balance of every account from its history, with its row count.
SELECT a.id AS account_id,
       CAST(COALESCE(SUM(CASE t.type WHEN 'income' THEN t.amount WHEN 'expense' THEN -t.amount WHEN 'transfer' THEN 0 END), 0) AS DECIMAL(22,2)) AS computed_balance,
       COUNT(t.account_id) AS transaction_count
FROM accounts a LEFT JOIN ledger_transactions t ON t.account_id = a.id
GROUP BY a.id
