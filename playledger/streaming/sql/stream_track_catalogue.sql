-- uses: staged
SELECT artist_key, track_key, arg_min(s.track_name, stage_id) AS track_name,
       arg_min(s.album, stage_id) FILTER (s.album <> '') AS album,
       arg_min(s.track_mbid, stage_id) FILTER (s.track_mbid <> '') AS track_mbid,
       max(played_uts) AS last_played_uts
FROM staged s
GROUP BY ALL
