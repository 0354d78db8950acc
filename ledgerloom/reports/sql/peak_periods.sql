-- The ten days with the most entries.
SELECT dot::date AS period, count(*) AS txn_count, sum(txn_amount) AS txn_volume
FROM txns
GROUP BY ALL
ORDER BY txn_count DESC, txn_volume DESC, period
LIMIT 10
