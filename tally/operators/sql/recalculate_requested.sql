-- Balance recalculation requests: admin only, then an existing account; applied rows show the correction.
WITH r AS (
  SELECT DISTINCT seq, actor_id, regexp_extract(path, '^/accounts/([^/?]*)/recalculate$', 1) AS idtext
  FROM api_requests WHERE method = 'POST' AND regexp_full_match(path, '/accounts/[^/?]*/recalculate')
), k AS (
  SELECT *, CASE WHEN regexp_full_match(idtext, '[0-9]{1,19}')
                  AND TRY_CAST(idtext AS HUGEINT) BETWEEN 1 AND 9223372036854775807
                 THEN CAST(idtext AS BIGINT) END AS aid
  FROM r
), h AS (
  SELECT account_id,
         SUM(CASE type WHEN 'income' THEN amount WHEN 'expense' THEN -amount ELSE 0 END) AS total
  FROM ledger_transactions GROUP BY account_id
), d AS (
  SELECT k.seq,
         CASE WHEN u.id IS NULL THEN 'unknown_actor'
              WHEN u.role IS DISTINCT FROM 'admin' THEN 'forbidden'
              WHEN a.id IS NULL THEN 'not_found'
              ELSE 'applied' END AS status,
         a.id AS aid, a.balance, CAST(COALESCE(h.total, 0) AS DECIMAL(22,2)) AS recalculated
  FROM k
  LEFT JOIN users u ON u.id = k.actor_id
  LEFT JOIN accounts a ON a.id = k.aid
  LEFT JOIN h ON h.account_id = a.id
)
SELECT seq, status,
       CASE WHEN status = 'applied' THEN aid END AS account_id,
       CASE WHEN status = 'applied' THEN balance END AS previous_balance,
       CASE WHEN status = 'applied' THEN recalculated END AS recalculated_balance,
       CASE WHEN status = 'applied' THEN recalculated - balance END AS drift_corrected
FROM d
