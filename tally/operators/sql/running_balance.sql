-- Balance after each movement of account 4, from zero, in (date, id) order.
SELECT account_id, id, transaction_date, type, amount,
       CAST(CASE type WHEN 'income' THEN amount WHEN 'expense' THEN -amount ELSE 0 END AS DECIMAL(12,2)) AS delta,
       CAST(SUM(CASE type WHEN 'income' THEN amount WHEN 'expense' THEN -amount ELSE 0 END)
            OVER (ORDER BY transaction_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_balance
FROM ledger_transactions
WHERE account_id = 4
ORDER BY transaction_date, id
