-- Each state of an account that differs from the one before it.
WITH states AS (
    SELECT *, NULL::bigint AS feed_no, NULL::timestamp AS valid_from FROM accounts
    UNION ALL
    SELECT * FROM ${valid_feed_accounts} JOIN (SELECT DISTINCT feed_no, sent_at FROM account_feed) USING (feed_no)
), spelled AS (
    SELECT *, to_json([name, address, brid, pid, doo::text, cbalance::text, ubalance::text, status])::text AS details
    FROM states
), versions AS (
    SELECT * EXCLUDE details FROM spelled
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY acid ORDER BY feed_no NULLS FIRST)
)
SELECT * EXCLUDE (feed_no, valid_from), row_number() OVER in_order AS version_no, feed_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY acid ORDER BY feed_no NULLS FIRST)
