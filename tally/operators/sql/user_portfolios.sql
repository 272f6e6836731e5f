-- Users with their accounts nested by id and the total of stored balances.
WITH n AS (SELECT account_id, COUNT(*) AS c FROM ledger_transactions GROUP BY account_id),
acc AS (
  SELECT a.user_id,
         list({'id': a.id, 'name': a.name, 'type': a.type, 'balance': a.balance, 'created_at': a.created_at,
               'transaction_count': COALESCE(n.c, 0)} ORDER BY a.id) AS accounts,
         SUM(a.balance) AS total
  FROM accounts a LEFT JOIN n ON n.account_id = a.id
  GROUP BY a.user_id
)
SELECT u.id, u.name, u.email, u.role, u.created_at, COALESCE(acc.accounts, []) AS accounts,
       CAST(COALESCE(acc.total, 0) AS DECIMAL(22,2)) AS total_balance
FROM users u LEFT JOIN acc ON acc.user_id = u.id
ORDER BY u.id
