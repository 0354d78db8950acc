-- Each entry with its account's net up to and including its instant.
SELECT acid, dot, txn_type, txn_amount, sum(paid_in - paid_out) OVER so_far AS running_balance
FROM ${entry_movements}
WINDOW so_far AS (PARTITION BY acid ORDER BY dot RANGE UNBOUNDED PRECEDING)
