SELECT *, lower(artist_name) AS artist_key
FROM dim_artist
QUALIFY artist_id = min(artist_id) OVER (PARTITION BY lower(artist_name))
