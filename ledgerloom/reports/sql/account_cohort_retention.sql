-- Each opening month's accounts against every month of the ledger from then on.
WITH members AS (
    SELECT acid, date_trunc('month', doo)::date AS cohort FROM accounts
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(dot)), max(dot), INTERVAL 1 MONTH))::date AS period FROM txns
), activity AS (
    SELECT DISTINCT acid, date_trunc('month', dot)::date AS period, true AS active FROM txns
)
SELECT cohort, period, datediff('month', cohort, period)::int AS months_open, count(*) AS cohort_size,
       count(active) AS active_accounts, count(active) / count(*) AS retention
FROM members JOIN months ON period >= cohort LEFT JOIN activity USING (acid, period)
GROUP BY cohort, period
