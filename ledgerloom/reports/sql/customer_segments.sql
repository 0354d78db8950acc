-- Each account's balance band and activity band.
SELECT acid,
       CASE WHEN cbalance >= 100000 THEN 4 WHEN cbalance >= 10000 THEN 3 WHEN cbalance >= 1000 THEN 2
            WHEN cbalance >= 0 THEN 1 WHEN cbalance < 0 THEN 0 END AS balance_band,
       CASE WHEN count(tno) >= 100 THEN 4 WHEN count(tno) >= 20 THEN 3 WHEN count(tno) >= 4 THEN 2
            WHEN count(tno) >= 1 THEN 1 ELSE 0 END AS activity_band
FROM accounts LEFT JOIN txns USING (acid)
GROUP BY acid, cbalance
