-- uses: top_items, library_items
WITH entries AS (
    SELECT 'top' || object_key || ' ' || list_pos AS entry, item AS track
    FROM top_items WHERE item_kind = 'track'
    UNION ALL
    SELECT 'library' || object_key || ' ' || item_pos, item -> '$.track' FROM library_items
), elements AS (
    SELECT entry, track ->> '$.id' AS id, unnest(json_extract(track, '$.artists[*]')) AS artist,
           generate_subscripts(json_extract(track, '$.artists[*]'), 1) AS place
    FROM entries
), credits AS (
    SELECT entry, id, place, lower(artist ->> '$.name') AS artist_key
    FROM elements
    WHERE id IS NOT NULL AND artist_key IS NOT NULL
)
SELECT c.artist_key,
       count(DISTINCT c.id) FILTER (c.place = 1) AS lead_tracks,
       count(DISTINCT c.id) FILTER (c.place > 1) AS guest_tracks,
       count(DISTINCT other.artist_key) AS partners
FROM credits c LEFT JOIN credits other ON other.entry = c.entry AND other.artist_key <> c.artist_key
GROUP BY ALL
