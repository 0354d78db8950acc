-- The readable feed rows sent within a day, per hour.
SELECT date_trunc('hour', dot) AS hour_start, count(*) AS txn_count, sum(txn_amount) AS txn_volume
FROM ${read_txn_feed}
WHERE txn_amount IS NOT NULL AND sent_at <= dot + INTERVAL 24 HOURS
GROUP BY ALL
