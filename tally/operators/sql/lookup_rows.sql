-- Transactions fetched by id in read requests, one row per stored copy, with the access verdict.
WITH k AS (
  SELECT DISTINCT seq, actor_id, CAST(regexp_extract(path, '^/transactions/([0-9]+)$', 1) AS BIGINT) AS id
  FROM api_requests
  WHERE method = 'GET' AND regexp_full_match(path, '/transactions/[0-9]{1,18}')
    AND CAST(regexp_extract(path, '^/transactions/([0-9]+)$', 1) AS BIGINT) > 0
), j AS (
  SELECT k.seq, k.id, t.id IS NOT NULL AS found, t.account_id, t.amount,
         CASE WHEN u.id IS NULL THEN 'unknown_actor'
              WHEN t.id IS NULL THEN 'not_found'
              WHEN a.id IS NULL THEN 'not_found'
              WHEN u.role = 'admin' OR a.user_id = k.actor_id THEN 'ok'
              ELSE 'forbidden' END AS verdict
  FROM k
  LEFT JOIN ledger_transactions t ON t.id = k.id
  LEFT JOIN users u ON u.id = k.actor_id
  LEFT JOIN accounts a ON a.id = t.account_id
)
SELECT seq, id, found, verdict,
       CASE WHEN verdict = 'ok' THEN account_id END AS account_id,
       CASE WHEN verdict = 'ok' THEN amount END AS amount
FROM j
