-- Each request with the first of its columns that is null or unknown.
SELECT * EXCLUDE reason, reason IS NULL AS accepted, reason
FROM (
    SELECT *, CASE WHEN (from_acid IN (SELECT acid FROM accounts)) IS NOT TRUE THEN 'from_acid'
                   WHEN (to_acid IN (SELECT acid FROM accounts)) IS NOT TRUE THEN 'to_acid'
                   WHEN (user_id IN (SELECT user_id FROM staff)) IS NOT TRUE THEN 'user_id'
                   WHEN (upper(brid) IN (SELECT brid FROM branches)) IS NOT TRUE THEN 'brid'
                   WHEN amount IS NULL THEN 'amount'
                   WHEN requested_at IS NULL THEN 'requested_at'
                   WHEN seq IS NULL THEN 'seq' END AS reason
    FROM transfer_requests
)
