-- uses: distinct_staged, stored_plays
WITH counts AS (
    SELECT listener_id, date_trunc('month', played_at)::DATE AS month_start, artist_key,
           count(play_id) AS earlier, count(*) AS later
    FROM (
        SELECT listener_id, played_at, artist_key, play_id FROM stored_plays
        UNION ALL
        SELECT listener_id, played_at, artist_key, NULL
        FROM distinct_staged
        ANTI JOIN stored_plays USING (listener_id, played_uts, artist_key, track_key)
    )
    GROUP BY ALL
)
SELECT listener_id, month_start,
       sum(earlier)::BIGINT AS plays_before, sum(later - earlier)::BIGINT AS plays_added,
       first(artist_key ORDER BY earlier DESC, artist_key) FILTER (earlier > 0) AS leader_before,
       first(artist_key ORDER BY later DESC, artist_key) AS leader_after
FROM counts
GROUP BY ALL
HAVING plays_added > 0
