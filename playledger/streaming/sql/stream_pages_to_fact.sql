-- uses: raw_plays, stored_plays
SELECT listener_id, played_uts, artist_key, track_key FROM raw_plays
EXCEPT
SELECT listener_id, played_uts, artist_key, track_key FROM stored_plays
