WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT l.source, bare FROM lines l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
    WHERE bare <> '' GROUP BY l.source, bare, site_pages
    HAVING count(DISTINCT doc_id) >= 5 AND 100 * count(DISTINCT doc_id) > site_pages
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE b.bare IS NULL), '') AS text
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
