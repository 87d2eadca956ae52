WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT source, bare, true AS dropped
    FROM lines JOIN (SELECT source, count(*) AS n_pages FROM documents GROUP BY source) USING (source)
    WHERE bare <> ''
    GROUP BY source, bare, n_pages
    HAVING count(DISTINCT doc_id) >= 3 AND 20 * count(DISTINCT doc_id) > n_pages
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (source, bare)
    GROUP BY doc_id
)
SELECT doc_id, d.source, c.text, coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(n_dropped_lines, 0)::INT AS n_dropped_lines
FROM documents d LEFT JOIN cleaned c USING (doc_id)
