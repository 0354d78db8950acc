-- Cash deposits per region name.
SELECT region_name, sum(txn_amount) AS total_deposits
FROM txns JOIN branches USING (brid) JOIN regions USING (rid)
WHERE txn_type = 'CD'
GROUP BY ALL
