-- Feed values that are too long or malformed.
WITH verdicts AS (
    SELECT 'account_feed' AS table_name, feed_no, checks.*
    FROM ${read_account_feed}, LATERAL (VALUES
        ('too_long', 'name', length(name) > 40), ('too_long', 'address', length(address) > 50),
        ('too_long', 'brid', length(brid) > 3), ('too_long', 'pid', length(pid) > 2),
        ('too_long', 'status', length(status) > 1), ('bad_time', 'doo', bad_doo),
        ('bad_money', 'cbalance', bad_cbalance), ('bad_money', 'ubalance', bad_ubalance)
    ) AS checks (rule, column_name, broken)
    UNION ALL
    SELECT 'txn_feed', feed_no, checks.*
    FROM ${read_txn_feed}, LATERAL (VALUES
        ('too_long', 'brid', length(brid) > 3), ('too_long', 'txn_type', length(txn_type) > 3),
        ('bad_time', 'dot', bad_dot), ('bad_time', 'chq_date', bad_chq_date),
        ('bad_integer', 'chq_no', bad_chq_no), ('bad_money', 'txn_amount', bad_txn_amount)
    ) AS checks (rule, column_name, broken)
)
SELECT table_name, rule, column_name, feed_no::varchar AS row_key FROM verdicts WHERE broken
