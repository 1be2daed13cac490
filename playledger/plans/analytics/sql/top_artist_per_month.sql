-- uses: stored_plays
SELECT listener_id, cal_year, cal_month, artist_id, artist_name, count(*) AS plays
FROM stored_plays JOIN dim_time USING (time_id)
GROUP BY listener_id, cal_year, cal_month, artist_id, artist_name
QUALIFY row_number() OVER (
    PARTITION BY listener_id, cal_year, cal_month ORDER BY plays DESC, artist_id
) = 1
ORDER BY listener_id, cal_year, cal_month
