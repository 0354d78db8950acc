-- Required values that are null or, in a feed's codes, times and amounts, blank.
WITH cells AS (
    SELECT 'products' AS table_name, * FROM (
        UNPIVOT (SELECT pid AS row_key, COLUMNS(*) IS NULL FROM products) ON * EXCLUDE row_key)
    UNION ALL SELECT 'regions', * FROM (
        UNPIVOT (SELECT rid::varchar AS row_key, COLUMNS(*) IS NULL FROM regions) ON * EXCLUDE row_key)
    UNION ALL SELECT 'branches', * FROM (
        UNPIVOT (SELECT brid AS row_key, COLUMNS(* EXCLUDE rid) IS NULL FROM branches) ON * EXCLUDE row_key)
    UNION ALL SELECT 'staff', * FROM (
        UNPIVOT (SELECT user_id::varchar AS row_key, COLUMNS(*) IS NULL FROM staff) ON * EXCLUDE row_key)
    UNION ALL SELECT 'accounts', * FROM (
        UNPIVOT (SELECT acid::varchar AS row_key, COLUMNS(*) IS NULL FROM accounts) ON * EXCLUDE row_key)
    UNION ALL SELECT 'txns', * FROM (
        UNPIVOT (SELECT tno::varchar AS row_key, COLUMNS(*) IS NULL FROM txns) ON * EXCLUDE row_key)
    UNION ALL SELECT 'account_feed', * FROM (
        UNPIVOT (
            SELECT feed_no::varchar AS row_key, COLUMNS(['name', 'address']) IS NULL,
                   (trim(COLUMNS(* EXCLUDE (name, address))::varchar, ' ') <> '') IS NOT TRUE
            FROM account_feed
        ) ON * EXCLUDE row_key)
    UNION ALL SELECT 'txn_feed', * FROM (
        UNPIVOT (
            SELECT feed_no::varchar AS row_key, (trim(COLUMNS(*)::varchar, ' ') <> '') IS NOT TRUE FROM txn_feed
        ) ON * EXCLUDE row_key)
)
SELECT DISTINCT table_name, 'not_null' AS rule, name AS column_name, row_key
FROM cells
WHERE value AND name NOT IN ('cbalance', 'ubalance', 'chq_no', 'chq_date')
