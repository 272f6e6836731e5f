-- Stored transactions breaking the category rule, with the first failing check.
SELECT * FROM (
  SELECT t.id, t.account_id, t.category_id, t.type,
         CASE WHEN t.type = 'transfer' AND t.category_id IS NOT NULL THEN 'transfer_has_category'
              WHEN t.type <> 'transfer' AND t.category_id IS NULL THEN 'category_required'
              WHEN t.category_id IS NOT NULL AND c.id IS NULL THEN 'category_not_found'
              WHEN c.type <> t.type THEN 'category_type_mismatch' END AS rule
  FROM ledger_transactions t LEFT JOIN categories c ON c.id = t.category_id
) WHERE rule IS NOT NULL
