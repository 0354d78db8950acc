-- A branch's rank is one more than the number of branches ahead of it.
WITH summary AS MATERIALIZED ${branch_performance}
SELECT branch_name, total_volume, 1 + (
    SELECT count(other.total_volume) FROM summary AS other
    WHERE other.total_volume > summary.total_volume OR summary.total_volume IS NULL
) AS performance_rank
FROM summary
