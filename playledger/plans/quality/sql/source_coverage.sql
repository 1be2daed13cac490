WITH members AS (
    SELECT 'artist' AS item_kind, platform_artist_id AS platform_id, mbid AS detail,
           artist_id IN (SELECT artist_id FROM dim_track JOIN fact_play USING (track_id)) AS played,
           artist_id IN (SELECT artist_id FROM fact_top WHERE item_kind = 'artist') AS ranked
    FROM dim_artist
    UNION ALL
    SELECT 'track', platform_track_id, album, track_id IN (SELECT track_id FROM fact_play),
           track_id IN (SELECT track_id FROM fact_top WHERE item_kind = 'track')
    FROM dim_track
)
SELECT item_kind,
       CASE WHEN played AND ranked THEN 'both' WHEN played THEN 'plays_only'
            WHEN ranked THEN 'top_only' ELSE 'neither' END AS presence,
       count(*) AS members, count(*) FILTER (platform_id <> '') AS with_platform_id,
       count(*) FILTER (detail <> '') AS with_detail
FROM members
GROUP BY ALL
