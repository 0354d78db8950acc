-- The accounts with all their deltas added.
SELECT * REPLACE (
    cbalance + (SELECT coalesce(sum(delta), 0) FROM balance_deltas AS d WHERE d.acid = accounts.acid) AS cbalance
)
FROM accounts
