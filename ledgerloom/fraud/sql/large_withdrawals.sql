-- Cash withdrawals above 2000, as a report.
SELECT name, txn_amount, dot, branch_name FROM ${stream_large_withdrawals}
