-- Every ledger entry.
SELECT tno, dot, acid, brid, txn_type, chq_no, chq_date, txn_amount, user_id FROM txns
