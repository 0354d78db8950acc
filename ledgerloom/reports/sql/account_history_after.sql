-- The entries of account 101 after the start of 2025.
SELECT * FROM txns WHERE acid = 101 AND dot > TIMESTAMP '2025-01-01 00:00:00'
