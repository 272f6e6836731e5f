-- Broken field rules of category create and patch bodies, in rule order.
WITH r AS (
  SELECT seq, method, CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests
  WHERE (method = 'POST' AND path = '/categories')
     OR (method = 'PATCH' AND regexp_full_match(path, '/categories/[^/?]+'))
), f AS (
  SELECT seq, method, json_type(j) = 'OBJECT' AS is_object,
         json_type(j, '$.name') AS name_t, json_extract_string(j, '$.name') AS name_v,
         json_type(j, '$.type') AS type_t, json_extract_string(j, '$.type') AS type_v
  FROM r
)
SELECT seq,
       CASE WHEN is_object IS NOT TRUE THEN ['malformed']
            ELSE list_filter([
              CASE WHEN (method = 'POST' OR name_t IS NOT NULL)
                    AND (name_t IS DISTINCT FROM 'VARCHAR' OR length(name_v) < 1 OR length(name_v) > 60)
                   THEN 'name_invalid' END,
              CASE WHEN (method = 'POST' OR type_t IS NOT NULL)
                    AND (type_t IS DISTINCT FROM 'VARCHAR' OR type_v NOT IN ('income', 'expense'))
                   THEN 'type_invalid' END], lambda x: x IS NOT NULL) END AS errors
FROM f
