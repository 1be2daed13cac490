-- uses: stored_tracks, stored_plays
SELECT l.listener_id, l.track_id, t.track_name, t.artist_name, added_at,
       count(play_id) AS artist_plays
FROM track_library l
JOIN stored_tracks t ON t.track_id = l.track_id
LEFT JOIN stored_plays p ON p.listener_id = l.listener_id AND p.artist_key = t.artist_key
WHERE in_library
GROUP BY ALL
HAVING count(*) FILTER (p.track_key = t.track_key) = 0
