-- uses: staged, track_targets
WITH offers AS (
    SELECT artist_key, track_key, arg_min(track_name, stage_id) AS spelling,
           arg_min(album, stage_id) FILTER (album <> '') AS offered
    FROM staged
    GROUP BY ALL
)
SELECT artist_key, track_key, track_id AS stored_id, coalesce(t.track_name, spelling) AS track_name,
       if(t.album <> '', t.album, offered) AS album,
       CASE WHEN track_id IS NULL THEN 'insert'
            WHEN coalesce(t.album, '') = '' AND offered IS NOT NULL THEN 'update'
            ELSE 'keep' END AS action
FROM offers LEFT JOIN track_targets t USING (artist_key, track_key)
