-- uses: offered_slots
SELECT top_id, artist_key IS NOT NULL AS recovered, artist_key, track_key
FROM fact_top
LEFT JOIN offered_slots USING (listener_id, snapshot_date, time_range, item_kind, list_pos)
WHERE item_kind = 'artist' AND artist_id IS NULL OR item_kind = 'track' AND track_id IS NULL
