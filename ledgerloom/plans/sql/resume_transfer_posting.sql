-- What each week of requests posts, and the state of all accounts after it.
WITH weeks AS (
    SELECT date_trunc('week', requested_at)::date AS week_start, count(*) AS request_count,
           count(*) FILTER (accepted) AS accepted_count, coalesce(sum(amount) FILTER (accepted), 0) AS amount_moved
    FROM ${validate_transfers}
    WHERE requested_at IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, CASE WHEN accepted_count > 0 THEN (SELECT coalesce(max(tno), 0) FROM txns)
                   + 2 * (sum(accepted_count) OVER (ORDER BY week_start))::bigint END AS last_tno
    FROM weeks
), legs AS ${transfer_legs}
SELECT week_start, request_count, accepted_count, amount_moved, last_tno - 2 * accepted_count + 1 AS first_tno,
       last_tno, total_balance, overdrawn_accounts
FROM numbered, LATERAL (
    SELECT sum(balance) AS total_balance, count(*) FILTER (balance < 0) AS overdrawn_accounts
    FROM (
        SELECT cbalance + coalesce(sum(delta) FILTER (requested_at < week_start + 7), 0) AS balance
        FROM accounts LEFT JOIN legs USING (acid)
        GROUP BY acid, cbalance
    )
)
