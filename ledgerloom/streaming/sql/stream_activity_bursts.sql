-- Runs of more than two entries that are at most 30 minutes apart.
WITH paused AS (
    SELECT *, dot - lag(dot) OVER (PARTITION BY acid ORDER BY dot) > INTERVAL 30 MINUTES AS after_pause FROM txns
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY acid ORDER BY dot) AS run FROM paused
)
SELECT acid, min(dot) AS first_dot, max(dot) AS last_dot, count(*) AS txn_count, sum(txn_amount) AS txn_volume
FROM numbered
GROUP BY acid, run
HAVING txn_count > 2
