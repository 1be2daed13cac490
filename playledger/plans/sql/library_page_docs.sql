SELECT *,
       CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]') END
           AS items,
       try_cast(doc ->> '$.total' AS BIGINT) AS total
FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM library_pages)
