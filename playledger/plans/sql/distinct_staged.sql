-- uses: staged
SELECT DISTINCT listener_id, played_uts, played_at, artist_key, track_key FROM staged
