-- uses: stored_plays
SELECT listener_id, month_start, count(*) AS plays,
       count(DISTINCT artist_key) FILTER (month_start = discovered) AS new_artists,
       count(*) FILTER (month_start = discovered) AS new_artist_plays,
       (sum(new_artists) OVER (PARTITION BY listener_id ORDER BY month_start))::BIGINT
           AS known_artists
FROM (
    SELECT listener_id, artist_key, date_trunc('month', played_at)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY listener_id, artist_key) AS discovered
    FROM stored_plays
)
GROUP BY listener_id, month_start
