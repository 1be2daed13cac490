-- uses: stored_tracks
SELECT * FROM stored_tracks
QUALIFY track_id = min(track_id) OVER (PARTITION BY artist_key, track_key)
