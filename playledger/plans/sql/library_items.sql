-- uses: library_page_docs
SELECT *,
       item ->> '$.track.name' AS track_name,
       item ->> '$.track.artists[0].name' AS artist_name,
       item ->> '$.track.id' AS platform_track_id,
       CASE WHEN regexp_full_match(item ->> '$.added_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(item ->> '$.added_at', '%Y-%m-%dT%H:%M:%SZ') END AS added_at
FROM (
    SELECT * EXCLUDE (doc, items), unnest(items) AS item,
           generate_subscripts(items, 1)::INT AS item_pos
    FROM library_page_docs
)
WHERE json_type(item, '$.track') <> 'NULL'
