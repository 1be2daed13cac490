-- uses: latest_slots, stored_plays
WITH ranges (time_range, opens) AS (
    VALUES ('short_term', TIMESTAMP '2026-06-03'), ('medium_term', TIMESTAMP '2026-01-01'),
           ('long_term', TIMESTAMP '2025-07-01')
), listed AS (
    SELECT listener_id, time_range, artist_id, min(list_pos) AS list_pos
    FROM latest_slots JOIN dim_artist USING (artist_id) JOIN ranges USING (time_range)
    WHERE item_kind = 'artist'
    GROUP BY ALL
), played AS (
    SELECT listener_id, time_range, artist_id, count(*) AS plays,
           (row_number() OVER (PARTITION BY listener_id, time_range
               ORDER BY plays DESC, artist_id))::INT
               AS real_rank
    FROM stored_plays JOIN ranges ON played_at >= opens
    WHERE listener_id IN (SELECT listener_id FROM fact_top)
    GROUP BY listener_id, time_range, artist_id
)
SELECT listener_id, time_range, artist_id, list_pos, plays, real_rank, real_rank - list_pos AS gap,
       CASE WHEN plays IS NULL THEN 'top_only' WHEN list_pos IS NULL THEN 'plays_only'
           ELSE 'both' END
           AS region
FROM listed FULL JOIN played USING (listener_id, time_range, artist_id)
