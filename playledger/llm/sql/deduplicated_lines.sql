WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT source, bare, true AS dropped
    FROM lines JOIN sites USING (source)
    WHERE bare <> ''
    GROUP BY source, bare, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.02
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate USING (source, bare) GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped,
    kept AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
