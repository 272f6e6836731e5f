-- Every stored transaction row, unchanged.
SELECT * FROM ledger_transactions
