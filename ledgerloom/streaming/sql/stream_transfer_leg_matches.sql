-- Withdrawals with each like deposit up to a second later.
SELECT debit.tno AS debit_tno, credit.tno AS credit_tno, debit.acid AS from_acid, credit.acid AS to_acid,
       debit.dot, txn_amount
FROM txns AS debit JOIN txns AS credit USING (brid, user_id, txn_amount)
WHERE debit.txn_type = 'CW' AND credit.txn_type = 'CD'
  AND credit.dot BETWEEN debit.dot AND debit.dot + INTERVAL 1 SECOND
