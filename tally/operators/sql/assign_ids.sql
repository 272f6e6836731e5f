-- New transaction requests numbered in seq order after the largest stored id.
SELECT seq, (SELECT MAX(id) FROM ledger_transactions) + ROW_NUMBER() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM api_requests WHERE method = 'POST' AND path = '/transactions')
