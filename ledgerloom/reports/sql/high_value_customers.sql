-- The ten largest balances with their accounts' volume.
SELECT acid, name, cbalance, sum(txn_amount) AS txn_volume
FROM accounts LEFT JOIN txns USING (acid)
WHERE cbalance IS NOT NULL
GROUP BY ALL
ORDER BY cbalance DESC, acid
LIMIT 10
