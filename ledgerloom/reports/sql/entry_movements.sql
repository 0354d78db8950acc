-- The entries with what each pays in and pays out; a cheque does neither.
SELECT *, (txn_type = 'CD')::tinyint * txn_amount AS paid_in, (txn_type = 'CW')::tinyint * txn_amount AS paid_out
FROM txns
