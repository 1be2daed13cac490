-- uses: library_items
SELECT *, lower(artist_name) AS artist_key, lower(track_name) AS track_key
FROM library_items
WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
