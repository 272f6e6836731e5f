-- Dates of equal monthly expenses, numbered by how many breaks came before them.
WITH days AS (
    SELECT DISTINCT account_id, category_id, amount, transaction_date AS day
    FROM ledger_transactions
    WHERE type = 'expense'
), gaps AS (
    SELECT *, day - lag(day) OVER same AS gap
    FROM days
    WINDOW same AS (PARTITION BY account_id, category_id, amount ORDER BY day)
), series AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap NOT BETWEEN 28 AND 31) OVER (
        PARTITION BY account_id, category_id, amount ORDER BY day) AS series
    FROM gaps
)
SELECT account_id, category_id, amount, min(day) AS first_date, max(day) AS last_date, count(*) AS payment_count
FROM series
GROUP BY account_id, category_id, amount, series
HAVING count(*) >= 3
