-- uses: artist_survivors
SELECT artist_id, artist_key, artist_name, plays, group_rank, survivor_id,
       arg_min(platform_artist_id, group_rank) FILTER (platform_artist_id IS NOT NULL)
           OVER (PARTITION BY artist_key) AS merged_platform_id
FROM artist_survivors
QUALIFY count(*) OVER (PARTITION BY artist_key) > 1
