-- Entries with a negative running balance, grouped by the next instant without one.
WITH entries AS (
    SELECT *, min(dot) FILTER (running_balance >= 0) OVER (PARTITION BY acid ORDER BY dot DESC) AS ended_at
    FROM ${running_balance}
)
SELECT acid, min(dot) AS started_at, ended_at, min(running_balance) AS lowest_balance, count(*) AS txn_count
FROM entries
WHERE running_balance < 0
GROUP BY ALL
