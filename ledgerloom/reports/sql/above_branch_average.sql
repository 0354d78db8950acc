-- Balances above the unrounded mean of their home branch.
SELECT name, cbalance, brid
FROM accounts
WINDOW branch AS (PARTITION BY brid)
QUALIFY cbalance * count(cbalance) OVER branch > sum(cbalance) OVER branch
