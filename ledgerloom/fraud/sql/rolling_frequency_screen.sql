-- Entries with more than two entries of their account in under 24 hours.
SELECT tno, acid, dot, count(*) OVER recent AS window_count, sum(txn_amount) OVER recent AS window_volume
FROM txns
WINDOW recent AS (PARTITION BY acid ORDER BY epoch_us(dot) RANGE 86399999999 PRECEDING)
QUALIFY window_count > 2
