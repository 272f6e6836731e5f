-- Access verdict of every request row from current roles and owners; the first failing check wins.
WITH r AS (
  SELECT seq, actor_id, method, path,
         split_part(path, '?', 1) AS route, contains(path, '?') AS has_query,
         CASE WHEN contains(path, '?') THEN substr(path, strpos(path, '?') + 1) END AS qs,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests
), s AS (
  SELECT *, string_split(ltrim(route, '/'), '/') AS segs FROM r
), k AS (
  SELECT *, segs[1] AS entity,
         CASE WHEN segs[1] <> 'auth' AND len(segs) >= 2 THEN segs[2] END AS idtext,
         CASE WHEN segs[1] <> 'auth' AND len(segs) >= 2 AND regexp_full_match(segs[2], '[0-9]{1,18}')
                   AND CAST(segs[2] AS BIGINT) > 0 THEN CAST(segs[2] AS BIGINT) END AS tid,
         CASE
           WHEN method = 'POST' AND route = '/auth/register' THEN 'register'
           WHEN method = 'POST' AND len(segs) = 1 THEN 'create'
           WHEN method = 'POST' AND segs[1] = 'accounts' AND len(segs) = 3 AND segs[3] = 'recalculate' THEN 'recalculate'
           WHEN method = 'GET' AND len(segs) = 1 AND has_query THEN 'search'
           WHEN method = 'GET' AND len(segs) = 1 THEN 'list'
           WHEN method = 'GET' AND len(segs) = 2 THEN 'read'
           WHEN method = 'PATCH' AND len(segs) = 2 THEN 'patch'
           WHEN method = 'DELETE' AND len(segs) = 2 THEN 'delete'
         END AS action,
         -- the account a transaction create names: a positive whole number or a string of digits
         CASE WHEN json_type(j, '$.account_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND TRY_CAST(json_extract_string(j, '$.account_id') AS DOUBLE) > 0
                   AND TRY_CAST(json_extract_string(j, '$.account_id') AS DOUBLE)
                       = floor(TRY_CAST(json_extract_string(j, '$.account_id') AS DOUBLE))
                THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.account_id') AS DOUBLE) AS BIGINT)
              WHEN json_type(j, '$.account_id') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(j, '$.account_id'), '[0-9]{1,18}')
                   AND CAST(json_extract_string(j, '$.account_id') AS BIGINT) > 0
                THEN CAST(json_extract_string(j, '$.account_id') AS BIGINT) END AS body_account,
         regexp_matches(coalesce(qs, ''), '(^|&)account_id(=|&|$)') AS has_account_filter,
         regexp_extract(coalesce(qs, ''), '(^|&)account_id=([^&]*)', 2) AS account_filter
  FROM s
), tx AS (
  SELECT id, min(account_id) AS account_id FROM ledger_transactions GROUP BY id
), f AS (
  SELECT k.*, u.id IS NOT NULL AS known, coalesce(u.role = 'admin', false) AS admin,
         t.id IS NOT NULL AS tx_found,
         CASE WHEN entity = 'accounts' THEN tid
              WHEN entity = 'transactions' AND action = 'create' THEN body_account
              WHEN entity = 'transactions' AND action = 'search' AND regexp_full_match(account_filter, '[0-9]{1,18}')
                   AND CAST(account_filter AS BIGINT) > 0 THEN CAST(account_filter AS BIGINT)
              WHEN entity = 'transactions' AND action IN ('read', 'patch', 'delete') THEN t.account_id
         END AS acct_key,
         tu.id IS NOT NULL AS user_found, tc.id IS NOT NULL AS cat_found
  FROM k
  LEFT JOIN users u ON u.id = k.actor_id
  LEFT JOIN tx t ON k.entity = 'transactions' AND k.action IN ('read', 'patch', 'delete') AND t.id = k.tid
  LEFT JOIN users tu ON k.entity = 'users' AND tu.id = k.tid
  LEFT JOIN categories tc ON k.entity = 'categories' AND tc.id = k.tid
), g AS (
  SELECT f.*, a.id IS NOT NULL AS acct_found, (f.admin OR a.user_id = f.actor_id) AS owner_ok
  FROM f LEFT JOIN accounts a ON a.id = f.acct_key
)
SELECT seq,
  CASE
    WHEN entity = 'auth' AND action = 'register' THEN 'ok'
    WHEN NOT known THEN 'unknown_actor'
    WHEN idtext IS NOT NULL AND tid IS NULL AND action IS DISTINCT FROM 'recalculate' THEN 'not_found'
    WHEN entity = 'accounts' AND action IN ('read', 'patch', 'delete') AND NOT acct_found THEN 'not_found'
    WHEN entity = 'accounts' AND action IN ('read', 'patch', 'delete') AND owner_ok IS NOT TRUE THEN 'forbidden'
    WHEN entity = 'accounts' AND action = 'recalculate' AND NOT admin THEN 'forbidden'
    WHEN entity = 'accounts' AND action = 'recalculate' AND NOT acct_found THEN 'not_found'
    WHEN entity = 'transactions' AND (action = 'create' OR (action = 'search' AND has_account_filter))
         AND NOT acct_found THEN 'not_found'
    WHEN entity = 'transactions' AND (action = 'create' OR (action = 'search' AND has_account_filter))
         AND owner_ok IS NOT TRUE THEN 'forbidden'
    WHEN entity = 'transactions' AND action IN ('read', 'patch', 'delete') AND NOT tx_found THEN 'not_found'
    WHEN entity = 'transactions' AND action IN ('read', 'patch', 'delete') AND NOT acct_found THEN 'not_found'
    WHEN entity = 'transactions' AND action IN ('read', 'patch', 'delete') AND owner_ok IS NOT TRUE THEN 'forbidden'
    WHEN entity = 'users' AND action IN ('read', 'patch', 'delete') AND NOT admin AND tid <> actor_id THEN 'forbidden'
    WHEN entity = 'users' AND action IN ('read', 'patch', 'delete') AND NOT user_found THEN 'not_found'
    WHEN entity = 'users' AND action IN ('create', 'list') AND NOT admin THEN 'forbidden'
    WHEN entity = 'categories' AND action IN ('create', 'patch', 'delete') AND NOT admin THEN 'forbidden'
    WHEN entity = 'categories' AND action IN ('patch', 'delete') AND NOT cat_found THEN 'not_found'
    ELSE 'ok'
  END AS verdict
FROM g
