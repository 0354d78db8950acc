-- Each entry against its account's mean, which is rounded to millionths by whole-number arithmetic.
SELECT txns.*, txn_amount * n > 2 * total AS flagged,
       (sign(total) * (((abs(total) * 2000000)::hugeint + n) // (2 * n)))::decimal(30, 0) * 0.000001 AS mean
FROM txns JOIN (SELECT acid, sum(txn_amount) AS total, count(*) AS n FROM txns GROUP BY ALL) USING (acid)
