-- The entries of account 101 from the first midnight of 2019 to its last.
SELECT * FROM txns
WHERE acid = 101 AND dot >= TIMESTAMP '2019-01-01 00:00:00' AND dot <= TIMESTAMP '2019-12-31 00:00:00'
