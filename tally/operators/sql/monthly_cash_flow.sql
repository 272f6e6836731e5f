-- Income, expense and net per user id and month with activity.
SELECT u.name AS user_name, strftime(t.transaction_date, '%Y-%m') AS month,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount END), 0) AS DECIMAL(22,2)) AS total_income,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'expense' THEN t.amount END), 0) AS DECIMAL(22,2)) AS total_expense,
       CAST(COALESCE(SUM(CASE WHEN t.type = 'income' THEN t.amount END), 0)
            - COALESCE(SUM(CASE WHEN t.type = 'expense' THEN t.amount END), 0) AS DECIMAL(23,2)) AS net_cash_flow
FROM ledger_transactions t
JOIN accounts a ON a.id = t.account_id
JOIN users u ON u.id = a.user_id
GROUP BY u.id, u.name, strftime(t.transaction_date, '%Y-%m')
ORDER BY user_name, month
