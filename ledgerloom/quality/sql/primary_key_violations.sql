-- Keys that repeat in a stored table, or would if every distinct row of the account feed were inserted.
WITH keys (table_name, column_name, row_key) AS (
    SELECT 'products', 'pid', pid FROM products
    UNION ALL SELECT 'regions', 'rid', rid::varchar FROM regions
    UNION ALL SELECT 'branches', 'brid', brid FROM branches
    UNION ALL SELECT 'staff', 'user_id', user_id::varchar FROM staff
    UNION ALL SELECT 'accounts', 'acid', acid::varchar FROM accounts
    UNION ALL SELECT 'txns', 'tno', tno::varchar FROM txns
    UNION ALL SELECT 'account_feed', 'acid', acid::varchar FROM (SELECT DISTINCT * FROM account_feed)
    UNION ALL SELECT 'account_feed', 'acid', acid::varchar FROM accounts SEMI JOIN account_feed USING (acid)
)
SELECT table_name, 'primary_key' AS rule, column_name, row_key, count(*) AS occurrences
FROM keys
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
