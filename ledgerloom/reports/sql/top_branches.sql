-- The three branch names with the highest volume.
SELECT branch_name, sum(txn_amount) AS total_volume
FROM txns JOIN branches USING (brid)
GROUP BY ALL
ORDER BY total_volume DESC, branch_name
LIMIT 3
