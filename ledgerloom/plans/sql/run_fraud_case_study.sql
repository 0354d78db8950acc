-- The size, alerts and control total of each output of the fraud case study.
WITH figures (output_name, row_count, alert_count, total) AS (
    SELECT 'large_withdrawals', count(*), count(*), sum(txn_amount) FROM ${large_withdrawals}
    UNION ALL SELECT 'high_frequency_accounts', count(*), count(*), sum(txn_count)::bigint
    FROM ${high_frequency_accounts}
    UNION ALL SELECT 'branch_daily_spikes', count(*), count(*), sum(daily_total) FROM ${branch_daily_spikes}
    UNION ALL SELECT 'fraud_flags', count(*), count(*) FILTER (flagged), sum(txn_amount) FILTER (flagged)
    FROM ${marked_entries}
    UNION ALL SELECT 'branch_report', count(*), 0, sum(total_txn_volume) FROM ${branch_report}
)
SELECT output_name, row_count, alert_count, coalesce(total, 0) AS control_total FROM figures
