-- Every entry under every screen and threshold, against its latest verdict.
WITH trials AS (
    SELECT screen, (usual * multiple)::bigint AS threshold
    FROM (VALUES ('high_frequency_accounts', 2), ('large_withdrawals', 2000), ('branch_daily_spikes', 2),
                 ('fraud_flags', 2)) AS screens (screen, usual),
         (VALUES (1), (2), (5), (10), (50)) AS multiples (multiple)
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY acid) AS n, sum(txn_amount) OVER (PARTITION BY acid) AS total,
           sum(txn_amount) OVER (PARTITION BY brid, dot::date) AS daily_total,
           sum(txn_amount) OVER (PARTITION BY brid) AS branch_total,
           count(DISTINCT dot::date) OVER (PARTITION BY brid) AS days
    FROM txns LEFT JOIN ${latest_verdicts} USING (tno)
), judged AS (
    SELECT screen, threshold, verdict,
           CASE screen WHEN 'high_frequency_accounts' THEN n > threshold
                       WHEN 'large_withdrawals' THEN txn_type = 'CW' AND txn_amount > threshold
                       WHEN 'branch_daily_spikes' THEN daily_total * days > threshold * branch_total
                       ELSE txn_amount * n > threshold * total END AS alert
    FROM trials LEFT JOIN entries ON true
)
SELECT screen, threshold, count(*) FILTER (alert) AS alert_count,
       count(*) FILTER (alert AND verdict) AS true_alerts, count(*) FILTER (alert AND NOT verdict) AS false_alerts,
       count(*) FILTER (verdict AND NOT alert) AS missed_frauds,
       true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
       true_alerts / nullif(true_alerts + missed_frauds, 0) AS alert_recall
FROM judged
GROUP BY screen, threshold
