-- Entries older than their account, and faulty cheques.
WITH cheques AS (SELECT * FROM txns WHERE txn_type = 'COD')
SELECT tno, acid, 'before_opening' AS finding FROM txns JOIN accounts USING (acid) WHERE dot::date < doo::date
UNION ALL
SELECT tno, acid, 'cheque_incomplete' FROM cheques WHERE chq_no IS NULL OR chq_date IS NULL
UNION ALL
SELECT tno, acid, 'cheque_post_dated' FROM cheques WHERE chq_date::date > dot::date
UNION ALL
SELECT tno, acid, 'cheque_reused' FROM cheques WHERE chq_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY acid, chq_no ORDER BY dot, tno) > 1
