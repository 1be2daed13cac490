-- uses: raw_plays, marks, stored_plays
SELECT listener_id, played_uts, artist_key, track_key,
       min(run_at) AS first_run_at, mark - played_uts AS seconds_below_mark
FROM raw_plays
JOIN marks USING (listener_id)
ANTI JOIN stored_plays USING (listener_id, played_uts, artist_key, track_key)
WHERE played_uts <= mark
GROUP BY ALL
