-- The management report, counted over the actual pairs.
SELECT branch_name, count(DISTINCT acid) AS total_accounts, count(*) FILTER (status = 'O') AS active_accounts,
       sum(txn_amount) AS total_txn_volume, count(tno) AS total_txn_count,
       coalesce(sum(paid_in), 0) AS total_deposits, coalesce(sum(paid_out), 0) AS total_withdrawals
FROM ${branch_pairs}
GROUP BY ALL
