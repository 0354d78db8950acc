-- The accounts that their deltas would leave below zero.
SELECT acid, cbalance, cbalance + sum(delta) AS new_balance,
       'Insufficient Funds: Transaction denied to prevent negative balance.' AS message
FROM accounts JOIN balance_deltas USING (acid)
GROUP BY acid, cbalance
HAVING new_balance < 0
