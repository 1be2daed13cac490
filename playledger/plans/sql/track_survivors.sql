-- uses: counted_tracks, artist_survivors
SELECT t.*, coalesce(a.survivor_id, t.artist_id) AS new_artist_id,
       row_number() OVER survival AS group_rank, first_value(track_id) OVER survival AS survivor_id
FROM counted_tracks t LEFT JOIN artist_survivors a ON a.artist_id = t.artist_id
WINDOW survival AS (
    PARTITION BY coalesce(a.survivor_id, t.artist_id), lower(track_name)
    ORDER BY t.plays DESC, track_id
)
