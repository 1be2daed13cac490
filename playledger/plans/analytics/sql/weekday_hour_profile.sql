SELECT listener_id, cal_weekday, cal_hour, count(*) AS plays,
       count(DISTINCT cal_date) AS active_days,
       plays / sum(plays) OVER (PARTITION BY listener_id) AS share
FROM fact_play JOIN dim_time USING (time_id)
GROUP BY listener_id, cal_weekday, cal_hour
