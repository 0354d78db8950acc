-- Clustering changes no row.
SELECT * FROM ${ledger_scan}
