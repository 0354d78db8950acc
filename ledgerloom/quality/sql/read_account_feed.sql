-- The distinct rows of the account feed in their stored types, and which of their values are malformed.
WITH texts AS ${feed_texts}
SELECT DISTINCT feed_no, acid, name, address,
       nullif(translate(trim(brid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS brid,
       nullif(translate(trim(pid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS pid,
       opened.as_time AS doo, cleared.as_money AS cbalance, uncleared.as_money AS ubalance,
       nullif(translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS status,
       opened.text IS NOT NULL AND opened.as_time IS NULL AS bad_doo,
       cleared.text IS NOT NULL AND cleared.as_money IS NULL AS bad_cbalance,
       uncleared.text IS NOT NULL AND uncleared.as_money IS NULL AS bad_ubalance
FROM account_feed AS feed
LEFT JOIN texts AS opened ON opened.text = feed.doo
LEFT JOIN texts AS cleared ON cleared.text = feed.cbalance
LEFT JOIN texts AS uncleared ON uncleared.text = feed.ubalance
