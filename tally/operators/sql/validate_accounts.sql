-- Broken field rules of account create and patch bodies, in rule order.
WITH r AS (
  SELECT seq, method, body, CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests
  WHERE (method = 'POST' AND path = '/accounts')
     OR (method = 'PATCH' AND regexp_full_match(path, '/accounts/[^/?]+'))
), f AS (
  SELECT seq, method, j, json_type(j) = 'OBJECT' AS is_object,
         json_type(j, '$.name') AS name_t, json_extract_string(j, '$.name') AS name_v,
         json_type(j, '$.type') AS type_t, json_extract_string(j, '$.type') AS type_v
  FROM r
), checks AS (
  SELECT seq, is_object,
         (method = 'POST' OR name_t IS NOT NULL)
           AND (name_t IS DISTINCT FROM 'VARCHAR' OR length(name_v) < 1 OR length(name_v) > 100) AS name_bad,
         (method = 'POST' OR type_t IS NOT NULL)
           AND (type_t IS DISTINCT FROM 'VARCHAR' OR type_v NOT IN ('cash', 'bank', 'e-wallet')) AS type_bad
  FROM f
)
SELECT seq,
       CASE WHEN is_object IS NOT TRUE THEN ['malformed']
            ELSE list_filter([CASE WHEN name_bad THEN 'name_invalid' END,
                              CASE WHEN type_bad THEN 'type_invalid' END], lambda x: x IS NOT NULL) END AS errors
FROM checks
