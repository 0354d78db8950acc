-- The size and control total of each standard report.
WITH figures (report_name, row_count, total) AS (
    SELECT 'account_details', count(*), sum(cbalance) FROM ${account_details}
    UNION ALL SELECT 'accounts_per_branch', count(*), sum(total_accounts)::bigint FROM ${accounts_per_branch}
    UNION ALL SELECT 'balance_by_product', count(*), sum(total_product_balance) FROM ${balance_by_product}
    UNION ALL SELECT 'transactions_with_users', count(*), sum(txn_amount) FROM ${transactions_with_users}
    UNION ALL SELECT 'top_branches', count(*), sum(total_volume) FROM ${top_branches}
    UNION ALL SELECT 'above_branch_average', count(*), sum(cbalance) FROM ${above_branch_average}
    UNION ALL SELECT 'deposits_by_region', count(*), sum(total_deposits) FROM ${deposits_by_region}
    UNION ALL SELECT 'frequent_customers', count(*), sum(transaction_count)::bigint FROM ${frequent_customers}
    UNION ALL SELECT 'running_balance', count(*), sum(running_balance) FROM ${running_balance}
    UNION ALL SELECT 'highest_txn_per_branch', count(*), sum(max_txn_amount) FROM ${highest_txn_per_branch}
)
SELECT report_name, row_count, coalesce(total, 0) AS control_total FROM figures
UNION ALL SELECT 'inactive_accounts', count(*), NULL FROM ${inactive_accounts}
