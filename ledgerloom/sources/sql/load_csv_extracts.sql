-- The accounts, unchanged by their trip through CSV, with control totals of their entries.
SELECT accounts.*, count(tno) AS txn_count, sum(txn_amount) AS txn_volume, max(dot) AS last_dot
FROM accounts LEFT JOIN txns USING (acid)
GROUP BY ALL
