WITH tracks AS (
    SELECT track_id, min(track_id) OVER (
        PARTITION BY lower(track_name), lower(artist_name), if(artist_name IS NULL, artist_id, 0)
    ) AS first_id
    FROM dim_track LEFT JOIN dim_artist USING (artist_id)
), sizes (table_name, size) AS (
    SELECT 'dim_artist', count(*) FROM dim_artist GROUP BY lower(artist_name)
    UNION ALL SELECT 'dim_track', count(*) FROM tracks GROUP BY first_id
    UNION ALL SELECT 'fact_play', count(*) FROM fact_play LEFT JOIN tracks USING (track_id)
        GROUP BY listener_id, played_uts, first_id, if(first_id IS NULL, play_id, 0)
    UNION ALL SELECT 'fact_top', 1 FROM fact_top
    UNION ALL SELECT 'track_library', count(*) FROM track_library LEFT JOIN tracks USING (track_id)
        GROUP BY listener_id, coalesce(first_id, track_id)
    UNION ALL SELECT unnest(['dim_artist', 'dim_track', 'fact_play', 'fact_top', 'track_library']), 0
)
SELECT table_name, sum(size)::BIGINT AS rows_before, count(*) FILTER (size > 1) AS groups_folded,
       count(*) FILTER (size > 0) AS rows_after
FROM sizes GROUP BY ALL
