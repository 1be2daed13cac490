SELECT listener_id, cal_hour AS peak_hour, count(*) AS plays,
       (sum(plays) OVER (PARTITION BY listener_id))::BIGINT AS total_plays,
       plays / total_plays AS share
FROM fact_play JOIN dim_time USING (time_id)
GROUP BY listener_id, cal_hour
QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, cal_hour) = 1
