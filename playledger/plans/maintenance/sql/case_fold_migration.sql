-- uses: track_survivors
WITH merged AS (
    SELECT survivor_id AS track_id,
           arg_min(album, group_rank) FILTER (album IS NOT NULL) AS album,
           arg_min(platform_track_id, group_rank) FILTER (platform_track_id IS NOT NULL)
               AS platform_id,
           count(DISTINCT (listener_id, played_uts)) FILTER (play_id IS NOT NULL) AS plays
    FROM track_survivors LEFT JOIN fact_play USING (track_id)
    GROUP BY survivor_id
)
SELECT track_id, track_name, new_artist_id AS artist_id, artist_name,
       m.album, platform_id AS platform_track_id, m.plays
FROM merged m
JOIN track_survivors USING (track_id)
LEFT JOIN dim_artist a ON a.artist_id = new_artist_id
