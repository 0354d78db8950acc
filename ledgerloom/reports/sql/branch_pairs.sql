-- Every home account of a branch paired with every entry made there. The job never builds these rows.
SELECT brid, branch_name, accounts.acid, status, tno, txn_amount, paid_in, paid_out
FROM branches LEFT JOIN accounts USING (brid) LEFT JOIN ${entry_movements} USING (brid)
