-- uses: staged, stored_plays
SELECT stage_id, listener_id, played_uts,
       CASE WHEN EXISTS (
                SELECT 1 FROM stored_plays p
                WHERE p.listener_id = s.listener_id AND p.played_uts = s.played_uts
                  AND p.artist_key = s.artist_key AND p.track_key = s.track_key
            ) THEN 'already_loaded'
            WHEN stage_id = min(stage_id) OVER same_play THEN 'inserted'
            ELSE 'repeat' END AS outcome
FROM staged s
WINDOW same_play AS (PARTITION BY listener_id, played_uts, artist_key, track_key)
