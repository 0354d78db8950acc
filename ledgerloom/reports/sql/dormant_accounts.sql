-- Open accounts that have been idle for more than 365 days at the end of the ledger.
WITH activity AS (
    SELECT acid, accounts.brid, cbalance, coalesce(max(dot), doo)::date AS last_active
    FROM accounts LEFT JOIN txns USING (acid)
    WHERE status = 'O'
    GROUP BY acid, accounts.brid, cbalance, doo
)
SELECT *, ((SELECT max(dot)::date FROM txns) - last_active)::int AS idle_days FROM activity WHERE idle_days > 365
