-- Every distinct text that a feed offers as a time, money or whole number, and what it reads as.
WITH sent AS (
    SELECT unnest([doo, cbalance, ubalance]) AS text FROM account_feed
    UNION
    SELECT unnest([dot, chq_no, chq_date, txn_amount]) FROM txn_feed
), stripped AS (
    SELECT text, trim(text, ' ') AS core FROM sent WHERE trim(text, ' ') <> ''
)
SELECT text,
       CASE WHEN regexp_full_match(core, '\d{4}-\d\d-\d\d( \d\d:[0-5]\d:[0-5]\d)?')
             AND core >= '1000' AND substr(core, 12, 2) < '24'
            THEN try_cast(core AS timestamp) END AS as_time,
       CASE WHEN regexp_full_match(core, '[+-]?\d+(\.\d+)?')
            THEN try_cast(core AS decimal(12, 2)) END AS as_money,
       CASE WHEN regexp_full_match(core, '\d{1,18}') THEN try_cast(core AS bigint) END AS as_integer
FROM stripped
