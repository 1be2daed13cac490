-- uses: platform_entries, track_targets
WITH offers AS (
    SELECT artist_key, track_key, arg_min(track_name, turn) AS spelling,
           arg_max(platform_track_id, turn) FILTER (platform_track_id IS NOT NULL) AS newest_id,
           arg_min(album, turn) FILTER (album <> '') AS first_album
    FROM platform_entries
    WHERE track_key IS NOT NULL
    GROUP BY ALL
)
SELECT artist_key, track_key, track_id AS stored_id, coalesce(t.track_name, spelling) AS track_name,
       coalesce(newest_id, t.platform_track_id) AS platform_track_id,
       if(t.album <> '', t.album, first_album) AS album
FROM offers LEFT JOIN track_targets t USING (artist_key, track_key)
