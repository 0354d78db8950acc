-- The management report in true totals.
WITH items AS (
    SELECT brid, status FROM accounts
    UNION ALL BY NAME
    SELECT brid, txn_amount, paid_in, paid_out FROM ${entry_movements}
)
SELECT branch_name, count(status) AS total_accounts, count(*) FILTER (status = 'O') AS active_accounts,
       sum(txn_amount) AS total_txn_volume, count(txn_amount) AS total_txn_count,
       coalesce(sum(paid_in), 0) AS total_deposits, coalesce(sum(paid_out), 0) AS total_withdrawals
FROM branches LEFT JOIN items USING (brid)
GROUP BY ALL
