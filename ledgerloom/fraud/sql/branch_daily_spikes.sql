-- The days above twice their branch's mean.
SELECT branch_name, txn_date, daily_total, mean AS avg_daily_total
FROM ${marked_branch_days} JOIN branches USING (brid)
WHERE is_spike
