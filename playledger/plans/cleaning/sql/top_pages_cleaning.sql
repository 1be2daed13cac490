-- uses: top_items
SELECT object_key, list_pos, listener_id, collected_on, time_range, item_kind,
       artist_name, platform_artist_id, track_name, album, platform_track_id
FROM top_items
