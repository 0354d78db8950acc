-- Accounts with more than two entries.
SELECT acid, count(*) AS txn_count FROM txns GROUP BY ALL HAVING txn_count > 2
