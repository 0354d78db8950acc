-- Accounts with their branch and product names.
SELECT acid, name, branch_name, product_name, cbalance
FROM accounts JOIN branches USING (brid) JOIN products USING (pid)
