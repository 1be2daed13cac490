WITH RECURSIVE ties AS (
    SELECT artist_id, 'name' AS kind, lower(artist_name) AS tie FROM dim_artist
    UNION ALL SELECT artist_id, 'mbid', mbid FROM dim_artist
    UNION ALL SELECT artist_id, 'platform', platform_artist_id FROM dim_artist
), links AS (
    SELECT a.artist_id AS here, b.artist_id AS there
    FROM ties a JOIN ties b USING (kind, tie)
    WHERE tie <> ''
), reached (artist_id, other) AS (
    SELECT artist_id, artist_id FROM dim_artist
    UNION
    SELECT artist_id, there FROM reached JOIN links ON here = other
)
SELECT artist_id, min(other) AS cluster_id FROM reached GROUP BY ALL
