-- The debit and the credit of each valid request.
WITH valid AS (SELECT * FROM ${validate_transfers} WHERE accepted)
SELECT *, 1 AS leg, from_acid AS acid, 'CW' AS txn_type, -amount AS delta FROM valid
UNION ALL
SELECT *, 2, to_acid, 'CD', amount FROM valid
