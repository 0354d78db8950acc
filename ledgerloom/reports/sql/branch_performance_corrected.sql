-- The performance summary in true totals.
SELECT branch_name,
       (SELECT count(*) FROM txns WHERE txns.brid = branches.brid) AS total_transactions,
       (SELECT sum(txn_amount) FROM txns WHERE txns.brid = branches.brid) AS total_volume,
       (SELECT count(*) FROM accounts WHERE accounts.brid = branches.brid) AS active_customers
FROM branches
