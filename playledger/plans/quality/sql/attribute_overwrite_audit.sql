-- uses: raw_plays
SELECT artist_id, mbid AS stored_mbid,
       first(artist_mbid ORDER BY played_uts, object_key, item_pos) AS oldest_mbid,
       count(DISTINCT artist_mbid) AS raw_values,
       CASE WHEN coalesce(mbid, '') = '' THEN 'lost' WHEN mbid = oldest_mbid THEN 'intact'
            WHEN bool_or(artist_mbid = mbid) THEN 'replaced' ELSE 'unsupported' END AS status
FROM dim_artist a JOIN raw_plays ON artist_key = lower(a.artist_name)
WHERE artist_key <> '' AND artist_mbid <> ''
GROUP BY artist_id, mbid
