-- All branch days with their spike marks.
SELECT * EXCLUDE mean FROM ${marked_branch_days}
