-- uses: stored_tracks, repair_candidates
SELECT table_name, row_id, new_value
FROM (
    SELECT 'dim_artist' AS table_name, artist_id AS row_id,
           lower(artist_name) AS artist_key, '' AS track_key
    FROM dim_artist WHERE coalesce(mbid, '') = ''
    UNION ALL
    SELECT 'dim_track', track_id, artist_key, track_key
    FROM stored_tracks WHERE coalesce(album, '') = ''
)
LEFT JOIN repair_candidates USING (table_name, artist_key, track_key)
