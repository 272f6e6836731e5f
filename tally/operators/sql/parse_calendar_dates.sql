-- The transaction_date text of transaction create and patch bodies read as a strict day.
WITH r AS (
  SELECT seq, CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests
  WHERE method IN ('POST', 'PATCH') AND regexp_full_match(path, '/transactions(/[^/?]+)?')
), d AS (
  SELECT seq, json_extract_string(j, '$.transaction_date') AS raw
  FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.transaction_date') = 'VARCHAR'
)
SELECT seq, raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(raw, '%Y-%m-%d') AS DATE) END AS parsed,
       regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(raw, '%Y-%m-%d') IS NOT NULL AS valid
FROM d
