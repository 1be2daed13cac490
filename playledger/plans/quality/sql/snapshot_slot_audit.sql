WITH expected AS (
    SELECT *, unnest(['artist', 'track']) AS item_kind
    FROM (
        SELECT *, unnest(['short_term', 'medium_term', 'long_term']) AS time_range
        FROM (SELECT DISTINCT listener_id, snapshot_date FROM fact_top)
    )
), checked AS (
    SELECT *, if(item_kind = 'artist', artist_id IN (SELECT artist_id FROM dim_artist),
                 track_id IN (SELECT track_id FROM dim_track)) AS resolves
    FROM fact_top
), counted AS (
    SELECT listener_id, snapshot_date, time_range, item_kind,
           count(top_id) AS slots, coalesce(max(list_pos), 0) AS last_pos,
           greatest(max(list_pos), 0) - count(DISTINCT list_pos) FILTER (list_pos >= 1) AS holes,
           count(top_id) FILTER (resolves IS NOT TRUE) AS unresolved
    FROM expected LEFT JOIN checked USING (listener_id, snapshot_date, time_range, item_kind)
    GROUP BY ALL
)
SELECT *, slots > 0 AND holes = 0 AND unresolved = 0 AS sound FROM counted
