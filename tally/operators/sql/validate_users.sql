-- Broken field rules of user create, registration and patch bodies, in rule order.
WITH r AS (
  SELECT seq, method, CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests
  WHERE (method = 'POST' AND path IN ('/users', '/auth/register'))
     OR (method = 'PATCH' AND regexp_full_match(path, '/users/[^/?]+'))
), f AS (
  SELECT seq, method = 'POST' AS whole, json_type(j) = 'OBJECT' AS is_object,
         json_type(j, '$.name') AS name_t, json_extract_string(j, '$.name') AS name_v,
         json_type(j, '$.email') AS email_t, json_extract_string(j, '$.email') AS email_v,
         json_type(j, '$.role') AS role_t, json_extract_string(j, '$.role') AS role_v
  FROM r
), e AS (
  SELECT *, split_part(email_v, '@', 2) AS domain FROM f
)
SELECT seq,
       CASE WHEN is_object IS NOT TRUE THEN ['malformed']
            ELSE list_filter([
              CASE WHEN (whole OR name_t IS NOT NULL)
                    AND (name_t IS DISTINCT FROM 'VARCHAR' OR length(name_v) < 1 OR length(name_v) > 100)
                   THEN 'name_invalid' END,
              CASE WHEN (whole OR email_t IS NOT NULL)
                    AND (email_t IS DISTINCT FROM 'VARCHAR' OR length(email_v) > 255
                         OR length(email_v) - length(replace(email_v, '@', '')) <> 1
                         OR regexp_matches(email_v, '\s')
                         OR split_part(email_v, '@', 1) = ''
                         OR NOT (domain LIKE '_%._%'))
                   THEN 'email_invalid' END,
              CASE WHEN role_t IS NOT NULL AND (role_t IS DISTINCT FROM 'VARCHAR' OR role_v NOT IN ('user', 'admin'))
                   THEN 'role_invalid' END], lambda x: x IS NOT NULL) END AS errors
FROM e
