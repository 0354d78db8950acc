-- A feed that arrives in order gives the entries of a single append.
SELECT feed_no, * EXCLUDE feed_no FROM ${append_transactions}
