-- uses: kept_plays, stored_plays
SELECT DISTINCT listener_id, played_uts, artist_key, track_key,
       played_at::DATE AS cal_date, hour(played_at)::INT AS cal_hour,
       year(played_at)::INT AS cal_year, month(played_at)::INT AS cal_month,
       day(played_at)::INT AS cal_day, (isodow(played_at) - 1)::INT AS cal_weekday
FROM kept_plays ANTI JOIN stored_plays USING (listener_id, played_uts, artist_key, track_key)
WHERE run_kind = 'backfill'
