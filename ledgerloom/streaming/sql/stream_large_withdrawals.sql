-- Cash withdrawals above 2000, with holder and paying branch.
SELECT tno, acid, name, txn_amount, dot, branch_name
FROM txns JOIN branches USING (brid) JOIN accounts USING (acid)
WHERE txn_type = 'CW' AND txn_amount > 2000
