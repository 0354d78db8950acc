-- The entries of all valid requests, with their accounts' balances afterwards.
SELECT (SELECT coalesce(max(tno), 0) FROM txns) + row_number() OVER (ORDER BY seq, leg) AS tno,
       seq, requested_at AS dot, acid, upper(legs.brid) AS brid, txn_type, amount AS txn_amount, user_id,
       cbalance + sum(delta) OVER (PARTITION BY acid) AS final_balance
FROM ${transfer_legs} AS legs JOIN accounts USING (acid)
