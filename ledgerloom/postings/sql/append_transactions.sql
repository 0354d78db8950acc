-- The valid feed entries, numbered on from the ledger.
SELECT (SELECT coalesce(max(tno), 0) FROM txns) + row_number() OVER (ORDER BY feed_no) AS tno, *
FROM ${valid_feed_entries} SEMI JOIN accounts USING (acid)
