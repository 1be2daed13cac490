-- uses: platform_entries, artist_targets
WITH offers AS (
    SELECT artist_key, arg_min(artist_name, turn) AS spelling,
           arg_max(platform_artist_id, turn) FILTER (platform_artist_id IS NOT NULL) AS newest_id
    FROM platform_entries
    GROUP BY ALL
)
SELECT artist_key, artist_id AS stored_id, coalesce(t.artist_name, spelling) AS artist_name,
       coalesce(newest_id, t.platform_artist_id) AS platform_artist_id
FROM offers LEFT JOIN artist_targets t USING (artist_key)
