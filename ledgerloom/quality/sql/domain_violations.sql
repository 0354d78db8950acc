-- Codes outside their lists.
WITH unknown_codes (table_name, column_name, id) AS (
    SELECT 'staff', 'designation', user_id FROM staff WHERE designation NOT IN ('M', 'T', 'C', 'O')
    UNION SELECT 'accounts', 'status', acid FROM accounts WHERE status NOT IN ('O', 'I', 'C')
    UNION SELECT 'txns', 'txn_type', tno FROM txns WHERE txn_type NOT IN ('CW', 'CD', 'COD')
    UNION SELECT 'account_feed', 'status', feed_no FROM ${read_account_feed} WHERE status NOT IN ('O', 'I', 'C')
    UNION SELECT 'txn_feed', 'txn_type', feed_no FROM ${read_txn_feed} WHERE txn_type NOT IN ('CW', 'CD', 'COD')
)
SELECT table_name, 'domain' AS rule, column_name, id::varchar AS row_key FROM unknown_codes
