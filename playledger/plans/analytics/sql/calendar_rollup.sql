SELECT grain, period, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM (
    SELECT listener_id, track_id, unnest(['day', 'month', 'year', 'all']) AS grain,
           unnest([strftime(cal_date, '%Y-%m-%d'), strftime(cal_date, '%Y-%m'),
                   strftime(cal_date, '%Y'), 'all']) AS period
    FROM fact_play JOIN dim_time USING (time_id)
)
GROUP BY ALL
