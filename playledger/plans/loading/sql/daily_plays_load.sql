-- uses: kept_plays, marks
SELECT listener_id, played_uts, artist_key, track_key,
       date_trunc('hour', played_at) AS played_hour, min(run_at) AS first_run_at
FROM kept_plays JOIN marks USING (listener_id)
WHERE run_kind = 'incremental' AND played_uts > mark
GROUP BY ALL
