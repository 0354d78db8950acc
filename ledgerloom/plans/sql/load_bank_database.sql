-- The control figures after clean stored tables have taken in both feeds.
WITH all_accounts AS (
    SELECT acid, cbalance FROM accounts
    UNION ALL
    SELECT acid, first(cbalance ORDER BY feed_no) FROM ${valid_feed_accounts} ANTI JOIN accounts USING (acid)
    GROUP BY acid
), all_entries AS (
    SELECT tno, txn_amount FROM txns
    UNION ALL
    SELECT (SELECT coalesce(max(tno), 0) FROM txns) + row_number() OVER (), txn_amount
    FROM ${valid_feed_entries} SEMI JOIN all_accounts USING (acid)
)
SELECT 'accounts' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM accounts) + (SELECT count(DISTINCT feed_no) FROM account_feed)
           - count(*) AS rejected_count,
       sum(cbalance) AS money_total, max(acid) AS max_key
FROM all_accounts
UNION ALL
SELECT 'txns', count(*), (SELECT count(*) FROM txns) + (SELECT count(DISTINCT feed_no) FROM txn_feed) - count(*),
       sum(txn_amount), max(tno)
FROM all_entries
UNION ALL SELECT 'products', count(*), 0, NULL, NULL FROM products
UNION ALL SELECT 'regions', count(*), 0, NULL, max(rid) FROM regions
UNION ALL SELECT 'branches', count(*), 0, NULL, NULL FROM branches
UNION ALL SELECT 'staff', count(*), 0, NULL, max(user_id) FROM staff
