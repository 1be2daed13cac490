-- uses: stored_plays
SELECT listener_id, week_date,
       (row_number() OVER (PARTITION BY listener_id, week_date
           ORDER BY count(*) DESC, artist_id))::INT
           AS real_rank,
       artist_id, count(*) AS plays
FROM (
    SELECT listener_id, artist_id,
           played_at::DATE - dayofweek(played_at)::INT + unnest([7, 14, 21, 28]) AS week_date
    FROM stored_plays
)
WHERE week_date <= DATE '2026-06-28'
GROUP BY listener_id, week_date, artist_id
QUALIFY real_rank <= 50
