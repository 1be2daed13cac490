-- uses: library_items
SELECT object_key, item_pos, listener_id, run_at, track_name, artist_name, platform_track_id,
       added_at
FROM library_items
