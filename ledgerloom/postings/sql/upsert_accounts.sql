-- The accounts after each one's latest valid feed row has replaced it.
WITH differing AS (
    (SELECT * EXCLUDE feed_no FROM ${valid_feed_accounts} QUALIFY feed_no = max(feed_no) OVER (PARTITION BY acid))
    EXCEPT
    SELECT * FROM accounts
)
SELECT *, if(acid IN (SELECT acid FROM accounts), 'updated', 'inserted') AS merge_action FROM differing
UNION ALL
SELECT *, 'unchanged' FROM accounts ANTI JOIN differing USING (acid)
