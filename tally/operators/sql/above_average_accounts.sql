-- Accounts above the exact mean stored balance; the mean is shown rounded to cents.
WITH s AS (SELECT SUM(balance) AS total, COUNT(*) AS n, CAST(SUM(balance) * 100 AS HUGEINT) AS c100 FROM accounts)
SELECT a.id, a.name, a.type, a.balance,
       CAST((s.c100 // s.n + CASE WHEN 2 * abs(s.c100 % s.n) >= s.n THEN sign(s.c100) ELSE 0 END) * 0.01 AS DECIMAL(16,2)) AS average_balance
FROM accounts a, s
WHERE a.balance * s.n > s.total
ORDER BY a.balance DESC
