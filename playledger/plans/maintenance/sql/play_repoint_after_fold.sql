-- uses: track_survivors
SELECT play_id, track_id AS old_track_id, survivor_id AS new_track_id,
       if(row_number() OVER collision > 1, 'dropped', 'moved') AS action
FROM fact_play JOIN track_survivors USING (track_id)
WINDOW collision AS (PARTITION BY listener_id, played_uts, survivor_id ORDER BY group_rank, play_id)
QUALIFY action = 'dropped' OR track_id <> survivor_id
