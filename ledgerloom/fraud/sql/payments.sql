-- Requests for a positive amount between two different known accounts.
SELECT * FROM transfer_requests
WHERE amount > 0 AND from_acid <> to_acid
  AND from_acid IN (SELECT acid FROM accounts) AND to_acid IN (SELECT acid FROM accounts)
