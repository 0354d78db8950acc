-- Stored balances against the ledger.
SELECT acid, cbalance,
       coalesce(sum(paid_in - paid_out), 0) AS ledger_balance,
       coalesce(sum(txn_amount) FILTER (txn_type = 'COD'), 0) AS cheque_total,
       cbalance - ledger_balance AS gap
FROM accounts LEFT JOIN ${entry_movements} USING (acid)
GROUP BY acid, cbalance
