-- Entries per home branch and branch of the transaction.
SELECT accounts.brid AS home_brid, entries.brid AS txn_brid, count(*) AS txn_count,
       count(DISTINCT acid) AS account_count, sum(paid_in) AS deposits, sum(paid_out) AS withdrawals,
       sum(paid_in - paid_out) AS net_cash
FROM ${entry_movements} AS entries JOIN accounts USING (acid)
GROUP BY ALL
