SELECT *, violations = 0 AS passed
FROM (
    SELECT 'play_key_repeated' AS check_name, count(*) AS violations
    FROM (SELECT 1 FROM fact_play GROUP BY listener_id, played_uts, track_id
        HAVING count(track_id) > 1)
    UNION ALL
    SELECT 'top_slot_repeated', count(*)
    FROM (
        SELECT 1 FROM fact_top
        GROUP BY listener_id, snapshot_date, time_range, item_kind, list_pos
        HAVING count(*) > 1
    )
    UNION ALL
    SELECT 'play_track_orphan', count(track_id) FROM fact_play ANTI JOIN dim_track USING (track_id)
    UNION ALL
    SELECT 'play_time_orphan', count(time_id) FROM fact_play ANTI JOIN dim_time USING (time_id)
    UNION ALL
    SELECT 'top_track_orphan', count(track_id) FROM fact_top ANTI JOIN dim_track USING (track_id)
    UNION ALL
    SELECT 'top_artist_orphan',
           count(artist_id) FROM fact_top ANTI JOIN dim_artist USING (artist_id)
    UNION ALL
    SELECT 'track_artist_orphan', count(*) FROM dim_track ANTI JOIN dim_artist USING (artist_id)
    UNION ALL
    SELECT 'library_track_orphan', count(*) FROM track_library ANTI JOIN dim_track USING (track_id)
    UNION ALL
    SELECT 'play_time_mismatch', count(*)
    FROM fact_play JOIN dim_time USING (time_id)
    WHERE cal_date <> make_timestamp(played_uts * 1000000)::DATE
       OR cal_hour <> hour(make_timestamp(played_uts * 1000000))
    UNION ALL
    SELECT 'top_wrong_kind',
           count(track_id) FILTER (item_kind = 'artist')
               + count(artist_id) FILTER (item_kind = 'track')
    FROM fact_top
)
