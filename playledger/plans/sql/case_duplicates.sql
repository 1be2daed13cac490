SELECT 'artist_case_duplicate' AS check_name, count(*) AS violations
FROM (SELECT 1 FROM dim_artist GROUP BY lower(artist_name) HAVING count(*) > 1)
UNION ALL
SELECT 'track_case_duplicate', count(*)
FROM (SELECT 1 FROM dim_track GROUP BY artist_id, lower(track_name) HAVING count(*) > 1)
