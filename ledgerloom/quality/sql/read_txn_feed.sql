-- The distinct rows of the entry feed in their stored types, and which of their values are malformed.
WITH texts AS ${feed_texts}
SELECT DISTINCT feed_no, sent_at, dated.as_time AS dot, acid,
       nullif(translate(trim(brid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS brid,
       nullif(translate(trim(txn_type, ' '), 'cdow', 'CDOW'), '') AS txn_type,
       numbered.as_integer AS chq_no, drawn.as_time AS chq_date, paid.as_money AS txn_amount, user_id,
       dated.text IS NOT NULL AND dated.as_time IS NULL AS bad_dot,
       numbered.text IS NOT NULL AND numbered.as_integer IS NULL AS bad_chq_no,
       drawn.text IS NOT NULL AND drawn.as_time IS NULL AS bad_chq_date,
       paid.text IS NOT NULL AND paid.as_money IS NULL AS bad_txn_amount
FROM txn_feed AS feed
LEFT JOIN texts AS dated ON dated.text = feed.dot
LEFT JOIN texts AS numbered ON numbered.text = feed.chq_no
LEFT JOIN texts AS drawn ON drawn.text = feed.chq_date
LEFT JOIN texts AS paid ON paid.text = feed.txn_amount
