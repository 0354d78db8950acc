-- Withdrawals above 2000 and above twice the mean withdrawal of the 90 days before.
WITH withdrawals AS (
    SELECT *, count(*) OVER earlier AS n, sum(txn_amount) OVER earlier AS total
    FROM txns
    WHERE txn_type = 'CW'
    WINDOW earlier AS (
        PARTITION BY acid ORDER BY dot RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT tno, acid, dot, txn_amount, n AS prior_count,
       (sign(total) * (((abs(total) * 2000000)::hugeint + n) // (2 * n)))::decimal(30, 0) * 0.000001 AS prior_avg
FROM withdrawals
WHERE txn_amount > 2000 AND txn_amount * n > 2 * total
