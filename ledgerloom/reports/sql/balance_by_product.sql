-- Balances per product name.
SELECT product_name, sum(cbalance) AS total_product_balance FROM accounts JOIN products USING (pid) GROUP BY ALL
