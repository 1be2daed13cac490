SELECT *, lower(artist_name) AS artist_key, lower(track_name) AS track_key
FROM dim_track JOIN dim_artist USING (artist_id)
