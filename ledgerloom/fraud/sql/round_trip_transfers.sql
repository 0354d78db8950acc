-- Circles of three links, from their lowest account.
WITH links AS (
    SELECT from_acid, to_acid, count(*) AS requests, sum(amount) AS total FROM ${payments} GROUP BY ALL
)
SELECT ab.from_acid AS acid_a, bc.from_acid AS acid_b, ca.from_acid AS acid_c,
       ab.requests + bc.requests + ca.requests AS request_count, least(ab.total, bc.total, ca.total) AS circled_amount
FROM links AS ab
JOIN links AS bc ON bc.from_acid = ab.to_acid
JOIN links AS ca ON ca.from_acid = bc.to_acid AND ca.to_acid = ab.from_acid
WHERE ab.from_acid < bc.from_acid AND ab.from_acid < ca.from_acid
