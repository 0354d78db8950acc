-- Accounts whose names and addresses are each within one edit. DuckDB's own distance counts bytes, so
-- two texts are matched by the patterns they give when a code point is replaced by, or gains, a wildcard.
WITH patterns AS (
    SELECT acid, who, place,
           flatten([[who[:i] || chr(1) || who[i + 1:], who[:i] || chr(1) || who[i + 2:]]
                    FOR i IN range(length(who) + 1)]) AS names,
           flatten([[place[:i] || chr(1) || place[i + 1:], place[:i] || chr(1) || place[i + 2:]]
                    FOR i IN range(length(place) + 1)]) AS places
    FROM ${account_holders}
    WHERE who <> '' AND place <> ''
), by_place AS (
    SELECT acid, unnest(places) AS pattern FROM patterns
), neighbours AS (
    SELECT DISTINCT a.acid AS acid_a, b.acid AS acid_b
    FROM by_place AS a JOIN by_place AS b ON a.pattern = b.pattern AND a.acid < b.acid
)
SELECT acid_a, acid_b, (a.who <> b.who)::int AS name_distance, (a.place <> b.place)::int AS address_distance
FROM neighbours JOIN patterns AS a ON a.acid = acid_a JOIN patterns AS b ON b.acid = acid_b
WHERE list_has_any(a.names, b.names) AND name_distance + address_distance > 0
