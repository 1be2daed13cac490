-- uses: raw_plays
SELECT *
FROM raw_plays
QUALIFY row_number() OVER (
    PARTITION BY listener_id, run_kind, run_at, played_uts, track_name
    ORDER BY page_no, item_pos, object_key
) = 1
