-- uses: latest_slots
WITH played AS (
    SELECT listener_id, track_id, count(*) AS plays,
           (row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_id))::INT
               AS real_rank
    FROM fact_play JOIN dim_track USING (track_id)
    WHERE played_uts >= epoch(TIMESTAMP '2026-06-03')
    GROUP BY listener_id, track_id
)
SELECT listener_id, list_pos, track_id, track_name, artist_name, plays, real_rank,
       coalesce(l.in_library, false) AS in_library
FROM latest_slots
JOIN dim_track t USING (track_id)
LEFT JOIN dim_artist a ON a.artist_id = t.artist_id
LEFT JOIN played USING (listener_id, track_id)
LEFT JOIN track_library l USING (listener_id, track_id)
WHERE item_kind = 'track' AND time_range = 'short_term'
