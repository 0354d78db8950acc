-- Every entry with its label.
SELECT acid, dot, txn_amount, mean AS avg_account_txn,
       if(flagged, 'FLAG: Potential Fraud (High Spike)', 'Normal') AS security_status
FROM ${marked_entries}
