-- uses: artist_clusters
WITH RECURSIVE ties AS (
    SELECT track_id, coalesce(cluster_id, artist_id)::VARCHAR AS kind, lower(track_name) AS tie
    FROM dim_track LEFT JOIN artist_clusters USING (artist_id)
    UNION ALL SELECT track_id, 'platform', platform_track_id FROM dim_track
), links AS (
    SELECT a.track_id AS here, b.track_id AS there
    FROM ties a JOIN ties b USING (kind, tie)
    WHERE tie <> ''
), reached (track_id, other) AS (
    SELECT track_id, track_id FROM dim_track
    UNION
    SELECT track_id, there FROM reached JOIN links ON here = other
), members AS (
    SELECT track_id, min(other) AS cluster_id FROM reached GROUP BY ALL
), totals AS (
    SELECT cluster_id, count(DISTINCT track_id) AS cluster_size,
           count(DISTINCT (listener_id, played_uts)) FILTER (play_id IS NOT NULL) AS cluster_plays
    FROM members LEFT JOIN fact_play USING (track_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN totals USING (cluster_id)
