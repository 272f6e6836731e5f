-- Body members outside each write route's allowed list, sorted and without repeats.
WITH r AS (
  SELECT seq, method, path, CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests WHERE method IN ('POST', 'PATCH')
), o AS (
  SELECT seq, json_keys(j) AS keys,
         CASE
           WHEN (method = 'POST' AND path = '/transactions')
             OR (method = 'PATCH' AND regexp_full_match(path, '/transactions/[^/?]+'))
             THEN ['account_id', 'category_id', 'type', 'amount', 'description', 'transaction_date']
           WHEN (method = 'POST' AND path IN ('/accounts', '/categories'))
             OR (method = 'PATCH' AND regexp_full_match(path, '/(accounts|categories)/[^/?]+'))
             THEN ['name', 'type']
           WHEN (method = 'POST' AND path = '/users')
             OR (method = 'PATCH' AND regexp_full_match(path, '/users/[^/?]+'))
             THEN ['name', 'email', 'password', 'role']
           WHEN method = 'POST' AND path = '/auth/register' THEN ['name', 'email', 'password']
           ELSE []::VARCHAR[]
         END AS allowed
  FROM r WHERE json_type(j) = 'OBJECT'
)
SELECT seq, list_sort(list_distinct(list_filter(keys, lambda k: NOT list_contains(allowed, k)))) AS unknown
FROM o
WHERE len(list_filter(keys, lambda k: NOT list_contains(allowed, k))) > 0
