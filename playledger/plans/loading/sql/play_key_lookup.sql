-- uses: staged, artist_targets, track_targets
SELECT *,
       CASE WHEN artist_id IS NULL THEN 'no_artist' WHEN track_id IS NULL THEN 'no_track'
            WHEN time_id IS NULL THEN 'no_hour' ELSE 'resolved' END AS status
FROM (
    SELECT stage_id, coalesce(t.artist_id, a.artist_id) AS artist_id, track_id,
           min(time_id) AS time_id
    FROM staged
    LEFT JOIN track_targets t USING (artist_key, track_key)
    LEFT JOIN artist_targets a USING (artist_key)
    LEFT JOIN dim_time ON cal_date = played_at::DATE AND cal_hour = hour(played_at)
    GROUP BY ALL
)
