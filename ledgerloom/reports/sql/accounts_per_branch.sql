-- Accounts per branch name.
SELECT branch_name, count(acid) AS total_accounts FROM branches LEFT JOIN accounts USING (brid) GROUP BY ALL
