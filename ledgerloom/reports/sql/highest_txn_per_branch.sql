-- The entries that equal their branch's largest.
SELECT branch_name, txn_amount AS max_txn_amount
FROM txns JOIN branches USING (brid)
QUALIFY txn_amount = max(txn_amount) OVER (PARTITION BY brid)
