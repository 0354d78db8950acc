-- The entries within 30 days of a chain of confirmed frauds on their own account.
WITH entries AS (
    SELECT * FROM txns LEFT JOIN ${latest_verdicts} USING (tno)
), frauds AS (
    SELECT *, dot - INTERVAL 60 DAYS > lag(dot) OVER (PARTITION BY acid ORDER BY dot) AS opens
    FROM entries WHERE verdict
), cases AS (
    SELECT acid, min(tno) AS case_id, min(dot) - INTERVAL 30 DAYS AS case_start, max(dot) + INTERVAL 30 DAYS AS case_end
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY acid ORDER BY dot) AS chain FROM frauds)
    GROUP BY acid, chain
)
SELECT case_id, case_start, case_end, entries.*
FROM entries JOIN cases ON entries.acid = cases.acid AND dot BETWEEN case_start AND case_end
