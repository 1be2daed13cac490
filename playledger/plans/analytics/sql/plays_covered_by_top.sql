-- uses: stored_plays
WITH lists AS (
    SELECT listener_id, snapshot_date,
           list(artist_id) AS artists, list(artist_id) FILTER (list_pos <= 10) AS top_ten,
           lead(snapshot_date, 1, DATE '9999-01-01')
               OVER (PARTITION BY listener_id ORDER BY snapshot_date) AS next_date
    FROM fact_top
    WHERE item_kind = 'artist' AND time_range = 'short_term'
    GROUP BY listener_id, snapshot_date
)
SELECT l.listener_id, snapshot_date, count(play_id) AS plays,
       count(play_id) FILTER (list_contains(artists, artist_id)) AS listed_plays,
       count(play_id) FILTER (list_contains(top_ten, artist_id)) AS top_ten_plays,
       listed_plays / nullif(plays, 0) AS coverage
FROM lists l
LEFT JOIN stored_plays p
    ON p.listener_id = l.listener_id AND played_at >= snapshot_date AND played_at < next_date
GROUP BY l.listener_id, snapshot_date
