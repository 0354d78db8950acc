-- A statement line for every month between an account's first and last entry.
WITH entries AS (
    SELECT *, date_trunc('month', dot)::date AS period FROM ${entry_movements}
), calendar AS (
    SELECT acid, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::date AS period
    FROM entries GROUP BY acid
), months AS (
    SELECT acid, period, coalesce(sum(paid_in), 0) AS deposits, coalesce(sum(paid_out), 0) AS withdrawals,
           count(tno) AS txn_count
    FROM calendar LEFT JOIN entries USING (acid, period)
    GROUP BY ALL
)
SELECT acid, period, sum(deposits - withdrawals) OVER so_far - deposits + withdrawals AS opening_balance,
       deposits, withdrawals, sum(deposits - withdrawals) OVER so_far AS closing_balance, txn_count
FROM months
WINDOW so_far AS (PARTITION BY acid ORDER BY period)
