SELECT play_id,
       CASE WHEN time_id IS NULL THEN 'no_hour'
            WHEN stored.cal_date IS NULL THEN 'dangling_hour' ELSE 'wrong_hour' END AS fault,
       time_id AS old_time_id, played_at::DATE AS cal_date, hour(played_at)::INT AS cal_hour
FROM (SELECT *, make_timestamp(played_uts * 1000000) AS played_at FROM fact_play)
LEFT JOIN dim_time AS stored USING (time_id)
WHERE stored.cal_date IS DISTINCT FROM played_at::DATE OR stored.cal_hour <> hour(played_at)
