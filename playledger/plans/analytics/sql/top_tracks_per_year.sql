-- uses: stored_plays
SELECT listener_id, year(played_at)::INT AS play_year,
       (row_number() OVER (PARTITION BY listener_id, play_year
           ORDER BY count(*) DESC, track_id))::INT
           AS track_rank,
       track_id, track_name, artist_name, count(*) AS plays
FROM stored_plays
GROUP BY listener_id, play_year, track_id, track_name, artist_name
QUALIFY track_rank <= 10
