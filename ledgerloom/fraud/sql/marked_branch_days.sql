-- Each branch's days, with its mean in millionths rounded by whole-number arithmetic.
WITH days AS (
    SELECT brid, dot::date AS txn_date, count(*) AS txn_count, sum(txn_amount) AS daily_total FROM txns GROUP BY ALL
), usual AS (
    SELECT brid, sum(daily_total) AS total, count(*) AS n FROM days GROUP BY ALL
)
SELECT days.*, daily_total * n > 2 * total AS is_spike,
       (sign(total) * (((abs(total) * 2000000)::hugeint + n) // (2 * n)))::decimal(30, 0) * 0.000001 AS mean
FROM days JOIN usual USING (brid)
