-- uses: staged
SELECT cal_date, cal_hour, year(cal_date)::INT AS cal_year, month(cal_date)::INT AS cal_month,
       day(cal_date)::INT AS cal_day, (isodow(cal_date) - 1)::INT AS cal_weekday,
       min(time_id) AS stored_id, count(time_id) = 0 AS is_new
FROM (SELECT DISTINCT played_at::DATE AS cal_date, hour(played_at)::INT AS cal_hour FROM staged)
LEFT JOIN dim_time USING (cal_date, cal_hour)
GROUP BY cal_date, cal_hour
