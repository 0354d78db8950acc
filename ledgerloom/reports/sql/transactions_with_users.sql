-- Entries with their employee's name.
SELECT tno, dot, txn_amount, user_name FROM txns JOIN staff USING (user_id)
