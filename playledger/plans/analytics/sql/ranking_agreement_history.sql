-- uses: stored_plays
WITH ranges (time_range, reach) AS (
    VALUES ('short_term', INTERVAL 28 DAY), ('medium_term', INTERVAL 6 MONTH),
           ('long_term', INTERVAL 12 MONTH)
), entries AS (
    SELECT listener_id, snapshot_date, time_range, reach, artist_id, min(list_pos) AS best,
           count(*) OVER (PARTITION BY listener_id, snapshot_date, time_range) AS listed
    FROM fact_top JOIN dim_artist USING (artist_id) JOIN ranges USING (time_range)
    WHERE item_kind = 'artist'
    GROUP BY listener_id, snapshot_date, time_range, reach, artist_id
), played AS (
    SELECT listener_id, snapshot_date, time_range, artist_id,
           row_number() OVER (
               PARTITION BY listener_id, snapshot_date, time_range ORDER BY count(*) DESC, artist_id
           ) AS real_rank
    FROM (SELECT DISTINCT listener_id, snapshot_date, time_range, reach FROM entries)
    JOIN stored_plays USING (listener_id)
    WHERE played_at >= snapshot_date - reach AND played_at < snapshot_date
    GROUP BY listener_id, snapshot_date, time_range, artist_id
)
SELECT listener_id, snapshot_date, time_range, listed, count(real_rank) AS listed_played,
       count(*) FILTER (real_rank <= listed) AS overlap, avg(abs(real_rank - best)) AS mean_gap
FROM entries LEFT JOIN played USING (listener_id, snapshot_date, time_range, artist_id)
GROUP BY ALL
