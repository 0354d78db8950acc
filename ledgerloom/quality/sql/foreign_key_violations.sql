-- Values without a parent in the stored tables.
WITH account_rows AS (
    SELECT 'accounts' AS table_name, acid AS id, brid, pid FROM accounts
    UNION ALL SELECT 'account_feed', feed_no, brid, pid FROM ${read_account_feed}
), entry_rows AS (
    SELECT 'txns' AS table_name, tno AS id, acid, brid, user_id FROM txns
    UNION ALL SELECT 'txn_feed', feed_no, acid, brid, user_id FROM ${read_txn_feed}
), orphans (table_name, column_name, row_key, present) AS (
    SELECT 'branches', 'rid', brid, rid IS NOT NULL FROM branches ANTI JOIN regions USING (rid)
    UNION SELECT table_name, 'brid', id::varchar, brid IS NOT NULL FROM account_rows ANTI JOIN branches USING (brid)
    UNION SELECT table_name, 'pid', id::varchar, pid IS NOT NULL FROM account_rows ANTI JOIN products USING (pid)
    UNION SELECT table_name, 'acid', id::varchar, acid IS NOT NULL FROM entry_rows ANTI JOIN accounts USING (acid)
    UNION SELECT table_name, 'brid', id::varchar, brid IS NOT NULL FROM entry_rows ANTI JOIN branches USING (brid)
    UNION SELECT table_name, 'user_id', id::varchar, user_id IS NOT NULL FROM entry_rows ANTI JOIN staff USING (user_id)
)
SELECT table_name, 'foreign_key' AS rule, column_name, row_key FROM orphans WHERE present
