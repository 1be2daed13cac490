-- uses: stored_plays
SELECT listener_id, artist_id, artist_name, count(*) AS plays,
       (row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist_id))::INT
           AS real_rank
FROM stored_plays
WHERE played_at >= TIMESTAMP '2026-06-03' AND listener_id IN (SELECT listener_id FROM fact_top)
GROUP BY listener_id, artist_id, artist_name
