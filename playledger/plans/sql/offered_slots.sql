-- uses: top_entries
SELECT listener_id, snapshot_date, time_range, item_kind, list_pos, artist_key, track_key
FROM top_entries
QUALIFY row_number() OVER (
    PARTITION BY listener_id, snapshot_date, time_range, item_kind, list_pos
    ORDER BY run_at, object_key
) = 1
