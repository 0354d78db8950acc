-- Each entry against the mean of its account's entries with lower numbers.
WITH entries AS (
    SELECT *, count(*) OVER earlier AS n, sum(txn_amount) OVER earlier AS total
    FROM txns
    WINDOW earlier AS (PARTITION BY acid ORDER BY tno ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT tno, acid, txn_amount, n AS prior_count,
       (sign(total) * (((abs(total) * 2000000)::hugeint + n) // (2 * n)))::decimal(30, 0) * 0.000001 AS prior_avg,
       if(txn_amount * n > 2 * total, 'FLAG: Potential Fraud (High Spike)', 'Normal') AS security_status
FROM entries
