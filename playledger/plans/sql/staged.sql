SELECT *, lower(artist_name) AS artist_key, lower(track_name) AS track_key,
       make_timestamp(played_uts * 1000000) AS played_at
FROM (SELECT DISTINCT * FROM staged_plays)
