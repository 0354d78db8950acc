-- Each employee's workload, ranked within their role.
SELECT *, rank() OVER (PARTITION BY designation ORDER BY txn_volume DESC NULLS LAST) AS volume_rank
FROM (
    SELECT staff.*, count(tno) AS txn_count, sum(txn_amount) AS txn_volume,
           count(DISTINCT acid) AS accounts_served, count(*) FILTER (flagged) AS flagged_count
    FROM staff LEFT JOIN ${marked_entries} USING (user_id)
    GROUP BY ALL
)
