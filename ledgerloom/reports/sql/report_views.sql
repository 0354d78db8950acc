-- The two published views, matched by branch name.
SELECT * FROM ${branch_performance} JOIN ${branch_report} USING (branch_name)
