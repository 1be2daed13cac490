-- uses: artist_survivors, distinct_staged
WITH RECURSIVE ties AS (
    SELECT artist_id, 'name' AS kind, lower(artist_name) AS tie FROM dim_artist
    UNION ALL SELECT artist_id, 'mbid', nullif(mbid, '') FROM dim_artist
    UNION ALL SELECT artist_id, 'platform', nullif(platform_artist_id, '') FROM dim_artist
), links AS (
    SELECT a.artist_id AS here, b.artist_id AS there FROM ties a JOIN ties b USING (kind, tie)
), reached (member, other) AS (
    SELECT artist_id, artist_id FROM dim_artist
    UNION
    SELECT member, there FROM reached JOIN links ON here = other
), members AS (
    SELECT member AS artist_id, first(other ORDER BY plays DESC, other) AS survivor
    FROM reached JOIN artist_survivors s ON s.artist_id = other GROUP BY member
), aliases AS (
    SELECT DISTINCT survivor, lower(artist_name) AS artist_key
    FROM members JOIN dim_artist USING (artist_id)
), held AS (
    SELECT survivor, lower(track_name) AS track_key, listener_id, played_uts, true AS stored
    FROM members JOIN dim_track USING (artist_id) LEFT JOIN fact_play USING (track_id)
    UNION ALL
    SELECT survivor, track_key, listener_id, played_uts, false
    FROM distinct_staged JOIN aliases USING (artist_key)
)
SELECT artist_id, artist_name, aliases,
       count(DISTINCT track_key) FILTER (stored) AS tracks,
       count(DISTINCT (track_key, listener_id, played_uts))
           FILTER (stored AND played_uts IS NOT NULL) AS plays,
       count(DISTINCT track_key) AS tracks_after_load,
       count(DISTINCT (track_key, listener_id, played_uts))
           FILTER (played_uts IS NOT NULL) AS plays_after_load
FROM (SELECT survivor, count(*) AS aliases FROM aliases GROUP BY ALL)
JOIN dim_artist ON artist_id = survivor
LEFT JOIN held USING (survivor)
GROUP BY ALL
