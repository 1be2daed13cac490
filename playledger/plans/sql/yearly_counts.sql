-- uses: stored_plays
SELECT listener_id, year(played_at)::INT AS play_year, artist_id, artist_name, count(*) AS plays,
       plays / sum(plays) OVER (PARTITION BY listener_id, play_year) AS share
FROM stored_plays
GROUP BY listener_id, play_year, artist_id, artist_name
