-- The dashboard table, built afresh from the ledger and the valid feed entries.
SELECT date_trunc('month', dot)::date AS period, entries.brid, pid, branch_name, region_name, product_name,
       count(*) AS txn_count, sum(txn_amount) AS txn_volume,
       coalesce(sum(txn_amount) FILTER (txn_type = 'CD'), 0) AS deposits,
       coalesce(sum(txn_amount) FILTER (txn_type = 'CW'), 0) AS withdrawals,
       count(DISTINCT acid) AS active_accounts
FROM (SELECT * FROM txns UNION ALL BY NAME SELECT * FROM ${append_transactions}) AS entries
JOIN branches USING (brid)
LEFT JOIN regions USING (rid)
JOIN accounts USING (acid)
JOIN products USING (pid)
GROUP BY ALL
