SELECT *,
       CASE json_type(doc, '$.recenttracks.track')
           WHEN 'ARRAY' THEN json_extract(doc, '$.recenttracks.track[*]')
           WHEN 'OBJECT' THEN [json_extract(doc, '$.recenttracks.track')]
       END AS items
FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM play_pages)
