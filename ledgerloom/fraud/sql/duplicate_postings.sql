-- Entries that equal an earlier one in all but their number.
SELECT tno, min(tno) OVER alike AS original_tno, acid, dot, txn_type, txn_amount, count(*) OVER alike AS copies
FROM txns
WINDOW alike AS (PARTITION BY dot, acid, brid, txn_type, chq_no, chq_date, txn_amount, user_id)
QUALIFY tno > original_tno
