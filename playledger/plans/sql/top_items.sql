-- uses: top_page_docs
SELECT *,
       if(item_kind = 'track', item ->> '$.artists[0].name', item ->> '$.name') AS artist_name,
       if(item_kind = 'track', item ->> '$.artists[0].id', item ->> '$.id') AS platform_artist_id,
       if(item_kind = 'track', item ->> '$.name', NULL) AS track_name,
       if(item_kind = 'track', item ->> '$.album.name', NULL) AS album,
       if(item_kind = 'track', item ->> '$.id', NULL) AS platform_track_id
FROM (
    SELECT * EXCLUDE (doc, items), unnest(items) AS item,
           generate_subscripts(items, 1)::INT AS list_pos
    FROM top_page_docs
)
WHERE item_kind IN ('artist', 'track') AND json_type(item) <> 'NULL'
