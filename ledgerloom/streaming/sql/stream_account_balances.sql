-- Each account's net, entry count and latest entry.
SELECT acid, sum(paid_in - paid_out) AS ledger_balance, count(*) AS txn_count, max(dot) AS last_dot,
       last(tno ORDER BY dot, tno) AS last_tno, last(brid ORDER BY dot, tno) AS last_brid
FROM ${entry_movements}
GROUP BY acid
