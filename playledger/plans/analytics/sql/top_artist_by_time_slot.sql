-- uses: stored_plays
SELECT listener_id, grain, slot, artist_id, artist_name, count(*) AS plays
FROM (
    SELECT *, unnest(['hour', 'weekday', 'month']) AS grain,
           unnest([cal_hour, cal_weekday, cal_month]) AS slot
    FROM stored_plays JOIN dim_time USING (time_id)
)
GROUP BY listener_id, grain, slot, artist_id, artist_name
QUALIFY row_number() OVER (PARTITION BY listener_id, grain, slot ORDER BY plays DESC, artist_id) = 1
