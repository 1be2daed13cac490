SELECT play_id, listener_id, make_timestamp(played_uts * 1000000) AS played_at,
       year(played_at)::INT AS play_year, track_name, album, artist_name, cal_hour, cal_weekday,
       coalesce(l.in_library, false) AS in_library
FROM fact_play
LEFT JOIN dim_track USING (track_id)
LEFT JOIN dim_artist USING (artist_id)
LEFT JOIN dim_time USING (time_id)
LEFT JOIN track_library l USING (listener_id, track_id)
