-- uses: saved_entries, complete_runs
SELECT listener_id, artist_key, track_key, run_at, added_at
FROM saved_entries
JOIN (SELECT listener_id, max(run_at) AS run_at FROM complete_runs GROUP BY ALL)
    USING (listener_id, run_at)
QUALIFY row_number() OVER (
    PARTITION BY listener_id, artist_key, track_key
    ORDER BY page_no DESC, item_pos DESC, object_key DESC
) = 1
