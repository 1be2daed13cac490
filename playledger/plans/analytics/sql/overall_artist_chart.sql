-- uses: stored_plays
SELECT artist_id, artist_name, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       row_number() OVER (ORDER BY plays DESC, artist_id) AS chart_rank,
       sum(plays) OVER (ORDER BY plays DESC, artist_id) / sum(plays) OVER () AS cumulative_share
FROM stored_plays
GROUP BY artist_id, artist_name
