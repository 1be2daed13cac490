-- uses: artist_survivors, track_survivors
SELECT top_id, f.artist_id AS old_artist_id, coalesce(a.survivor_id, f.artist_id) AS new_artist_id,
       f.track_id AS old_track_id, coalesce(t.survivor_id, f.track_id) AS new_track_id
FROM fact_top f
LEFT JOIN artist_survivors a ON a.artist_id = f.artist_id
LEFT JOIN track_survivors t ON t.track_id = f.track_id
WHERE a.group_rank > 1 OR t.group_rank > 1
