-- The four screens per account.
WITH counts AS (
    SELECT acid, count(tno) AS txn_count,
           count(*) FILTER (txn_type = 'CW' AND txn_amount > 2000) AS large_withdrawal_count,
           count(*) FILTER (flagged) AS flagged_count, count(*) FILTER (is_spike) AS spike_day_count
    FROM accounts
    LEFT JOIN ${marked_entries} AS entries USING (acid)
    LEFT JOIN ${marked_branch_days} AS days ON days.brid = entries.brid AND txn_date = dot::date
    GROUP BY acid
)
SELECT *, (txn_count > 2)::int + (large_withdrawal_count > 0)::int + (flagged_count > 0)::int
          + (spike_day_count > 0)::int AS screens_hit
FROM counts
