SELECT 'dim_artist' AS table_name, count(*) AS row_count,
       count(*) FILTER (mbid IS NULL OR platform_artist_id IS NULL) AS rows_with_null,
       min(artist_id) AS min_id, max(artist_id) AS max_id
FROM dim_artist
UNION ALL
SELECT 'dim_track', count(*), count(*) FILTER (album IS NULL OR platform_track_id IS NULL),
       min(track_id), max(track_id)
FROM dim_track
UNION ALL
SELECT 'dim_time', count(*), 0, min(time_id), max(time_id) FROM dim_time
UNION ALL
SELECT 'fact_play', count(*), count(*) FILTER (track_id IS NULL OR time_id IS NULL),
       min(play_id), max(play_id)
FROM fact_play
UNION ALL
SELECT 'fact_top', count(*), count(*) FILTER (track_id IS NULL OR artist_id IS NULL),
       min(top_id), max(top_id)
FROM fact_top
UNION ALL
SELECT 'track_library', count(*), count(*) FILTER (in_library IS NULL OR added_at IS NULL),
       min(listener_id), max(listener_id)
FROM track_library
