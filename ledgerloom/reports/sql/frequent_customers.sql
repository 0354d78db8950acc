-- Holders of accounts with more than three entries.
SELECT name, transaction_count
FROM accounts JOIN (SELECT acid, count(*) AS transaction_count FROM txns GROUP BY ALL) USING (acid)
WHERE transaction_count > 3
