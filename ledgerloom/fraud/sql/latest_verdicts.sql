-- The last verdict given on each entry.
SELECT tno, arg_max(is_fraud, review_no) AS verdict FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY tno
