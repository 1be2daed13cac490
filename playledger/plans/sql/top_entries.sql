-- uses: top_items
SELECT *, collected_on AS snapshot_date,
       lower(artist_name) AS artist_key, lower(track_name) AS track_key
FROM top_items
WHERE artist_name IS NOT NULL AND (item ->> '$.name') IS NOT NULL
