-- uses: counted_tracks
SELECT *, (row_number() OVER survival)::INT AS group_rank,
       first_value(artist_id) OVER survival AS survivor_id
FROM (
    SELECT a.*, lower(artist_name) AS artist_key, coalesce(sum(t.plays), 0)::BIGINT AS plays
    FROM dim_artist a LEFT JOIN counted_tracks t ON t.artist_id = a.artist_id
    GROUP BY ALL
)
WINDOW survival AS (PARTITION BY artist_key ORDER BY plays DESC, artist_id)
