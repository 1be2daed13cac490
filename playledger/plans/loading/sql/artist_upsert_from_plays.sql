-- uses: staged, artist_targets
WITH offers AS (
    SELECT artist_key, arg_min(artist_name, stage_id) AS spelling,
           arg_min(artist_mbid, stage_id) FILTER (artist_mbid <> '') AS offered
    FROM staged
    GROUP BY ALL
)
SELECT artist_key, artist_id AS stored_id, coalesce(t.artist_name, spelling) AS artist_name,
       if(t.mbid <> '', t.mbid, offered) AS mbid,
       CASE WHEN artist_id IS NULL THEN 'insert'
            WHEN coalesce(t.mbid, '') = '' AND offered IS NOT NULL THEN 'update'
            ELSE 'keep' END AS action
FROM offers LEFT JOIN artist_targets t USING (artist_key)
