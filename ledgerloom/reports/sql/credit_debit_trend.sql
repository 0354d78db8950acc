-- The bank's credits and debits per month.
SELECT *, net - lag(net) OVER (ORDER BY period) AS net_change
FROM (
    SELECT date_trunc('month', dot)::date AS period, sum(paid_in) AS credits, sum(paid_out) AS debits,
           sum(paid_in - paid_out) AS net
    FROM ${entry_movements}
    GROUP BY ALL
)
