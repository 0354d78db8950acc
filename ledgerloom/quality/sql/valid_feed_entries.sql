-- The rows of the entry feed that keep every ledger rule, except that their account is not looked up.
SELECT dot, acid, brid, txn_type, chq_no, chq_date, txn_amount, user_id, feed_no
FROM ${read_txn_feed}
WHERE dot IS NOT NULL AND txn_amount IS NOT NULL AND NOT bad_chq_no AND NOT bad_chq_date
  AND txn_type IN ('CW', 'CD', 'COD')
  AND brid IN (SELECT brid FROM branches)
  AND user_id IN (SELECT user_id FROM staff)
