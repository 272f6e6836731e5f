-- One typed change row per distinct seq: entity, action, path id and the body members sent.
WITH r AS (
  SELECT DISTINCT seq, received_at, actor_id, method, path, body FROM api_requests
), p AS (
  SELECT *, split_part(path, '?', 1) AS route, contains(path, '?') AS has_query,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM r
), s AS (
  SELECT *, string_split(ltrim(route, '/'), '/') AS segs FROM p
)
SELECT seq, received_at, actor_id, segs[1] AS entity,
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
       CASE WHEN segs[1] <> 'auth' AND len(segs) >= 2 THEN segs[2] END AS target_text,
       CASE WHEN segs[1] <> 'auth' AND len(segs) >= 2 AND regexp_full_match(segs[2], '[0-9]{1,19}')
                 AND TRY_CAST(segs[2] AS HUGEINT) BETWEEN 1 AND 9223372036854775807
            THEN CAST(segs[2] AS BIGINT) END AS target_id,
       body IS NULL OR coalesce(json_type(j) = 'OBJECT', false) AS body_ok,
       CASE WHEN json_type(j) = 'OBJECT' THEN list_sort(list_distinct(json_keys(j))) END AS sent
FROM s
