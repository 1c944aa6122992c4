SELECT *
FROM ledger
