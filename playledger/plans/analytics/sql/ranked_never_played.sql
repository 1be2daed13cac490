-- uses: latest_slots, stored_tracks, stored_plays
WITH listed AS (
    SELECT listener_id, time_range, item_kind, list_pos, artist_name, track_name
    FROM latest_slots JOIN stored_tracks USING (track_id) WHERE item_kind = 'track'
    UNION ALL
    SELECT listener_id, time_range, item_kind, list_pos, artist_name, NULL
    FROM latest_slots JOIN dim_artist USING (artist_id) WHERE item_kind = 'artist'
)
SELECT *
FROM listed l
WHERE NOT EXISTS (
    SELECT 1 FROM stored_plays p
    WHERE p.listener_id = l.listener_id AND p.artist_key = lower(l.artist_name)
      AND (l.item_kind = 'artist' OR p.track_key = lower(l.track_name))
)
