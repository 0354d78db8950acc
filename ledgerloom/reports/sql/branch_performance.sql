-- The performance summary, counted over the actual pairs.
SELECT any_value(branch_name) AS branch_name, count(tno) AS total_transactions, sum(txn_amount) AS total_volume,
       count(DISTINCT acid) AS active_customers
FROM ${branch_pairs}
GROUP BY brid
