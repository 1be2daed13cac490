-- uses: kept_plays
SELECT object_key, item_pos, listener_id, played_uts, played_at,
       track_name, artist_name, album, track_mbid, artist_mbid
FROM kept_plays
