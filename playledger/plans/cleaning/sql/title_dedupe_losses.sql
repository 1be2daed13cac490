-- uses: raw_plays, kept_plays
SELECT lost.object_key, lost.item_pos, listener_id, played_uts, track_name,
       kept.artist_name AS kept_artist, lost.artist_name AS lost_artist
FROM raw_plays lost
JOIN kept_plays kept USING (listener_id, run_kind, run_at, played_uts, track_name)
WHERE lost.artist_key <> kept.artist_key
