-- Transaction create body rules plus two caller rules: a blank description and a day after arrival.
WITH r AS (
  SELECT seq, received_at, CASE WHEN json_valid(body) THEN body END AS j
  FROM api_requests WHERE method = 'POST' AND path = '/transactions'
), f AS (
  SELECT seq, received_at, json_type(j) = 'OBJECT' AS is_object,
         json_type(j, '$.account_id') AS acc_t, json_extract_string(j, '$.account_id') AS acc_s,
         json_type(j, '$.category_id') AS cat_t, json_extract_string(j, '$.category_id') AS cat_s,
         json_type(j, '$.type') AS type_t, json_extract_string(j, '$.type') AS type_v,
         CASE WHEN json_type(j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(j, '$.amount') AS DECIMAL(38,10)) END AS amt_v,
         json_type(j, '$.description') AS desc_t, json_extract_string(j, '$.description') AS desc_v,
         json_type(j, '$.transaction_date') AS date_t, json_extract_string(j, '$.transaction_date') AS date_v
  FROM r
), ok AS (
  SELECT *,
    CASE WHEN acc_t IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN TRY_CAST(acc_s AS DOUBLE) > 0 AND TRY_CAST(acc_s AS DOUBLE) = floor(TRY_CAST(acc_s AS DOUBLE))
         WHEN acc_t = 'VARCHAR'
           THEN regexp_full_match(acc_s, '[0-9]{1,19}') AND TRY_CAST(acc_s AS HUGEINT) BETWEEN 1 AND 9223372036854775807
         ELSE false END AS acc_ok,
    CASE WHEN cat_t IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN TRY_CAST(cat_s AS DOUBLE) > 0 AND TRY_CAST(cat_s AS DOUBLE) = floor(TRY_CAST(cat_s AS DOUBLE))
         WHEN cat_t = 'VARCHAR'
           THEN regexp_full_match(cat_s, '[0-9]{1,19}') AND TRY_CAST(cat_s AS HUGEINT) BETWEEN 1 AND 9223372036854775807
         ELSE false END AS cat_ok,
    amt_v IS NOT NULL AND amt_v > 0 AND amt_v <= 9999999999.99 AND amt_v = round(amt_v, 2) AS amt_ok,
    CASE WHEN date_t = 'VARCHAR' AND regexp_full_match(date_v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date_v, '%Y-%m-%d') AS DATE) END AS day
  FROM f
)
SELECT seq,
       CASE WHEN is_object IS NOT TRUE THEN ['malformed']
            ELSE list_filter([
              CASE WHEN NOT acc_ok THEN 'account_id_invalid' END,
              CASE WHEN cat_t IS NOT NULL AND cat_t <> 'NULL' AND NOT cat_ok THEN 'category_id_invalid' END,
              CASE WHEN type_t IS DISTINCT FROM 'VARCHAR' OR type_v NOT IN ('income', 'expense', 'transfer')
                   THEN 'type_invalid' END,
              CASE WHEN NOT amt_ok THEN 'amount_invalid' END,
              CASE WHEN desc_t IS NOT NULL AND desc_t <> 'NULL'
                    AND (desc_t <> 'VARCHAR' OR length(desc_v) > 500) THEN 'description_invalid' END,
              CASE WHEN day IS NULL THEN 'transaction_date_invalid' END,
              CASE WHEN desc_t = 'VARCHAR'
                    AND regexp_full_match(desc_v, '[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*')
                   THEN 'description_empty' END,
              CASE WHEN day > CAST(received_at AS DATE) THEN 'future_date' END
            ], lambda x: x IS NOT NULL) END AS errors
FROM ok
