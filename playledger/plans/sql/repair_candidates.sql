-- uses: raw_plays
SELECT 'dim_artist' AS table_name, artist_key, '' AS track_key,
       first(artist_mbid ORDER BY played_uts, object_key, item_pos) AS new_value
FROM raw_plays
WHERE ends_with(object_key, '.json') AND artist_name <> '' AND artist_mbid <> ''
GROUP BY artist_key
UNION ALL
SELECT 'dim_track', artist_key, track_key, first(album ORDER BY played_uts, object_key, item_pos)
FROM raw_plays
WHERE ends_with(object_key, '.json') AND artist_name <> '' AND track_name <> '' AND album <> ''
GROUP BY artist_key, track_key
