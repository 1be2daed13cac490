-- uses: current_libraries, complete_runs, stored_tracks
WITH earlier AS (
    SELECT DISTINCT listener_id, artist_key, track_key, true AS was_saved
    FROM track_library JOIN stored_tracks USING (track_id)
    WHERE in_library AND listener_id IN (SELECT listener_id FROM complete_runs)
)
SELECT listener_id, artist_key, track_key, run_at IS NOT NULL AS in_library,
       CASE WHEN was_saved IS NULL THEN 'added' WHEN run_at IS NULL THEN 'removed' ELSE 'kept' END
           AS change,
       added_at
FROM current_libraries FULL JOIN earlier USING (listener_id, artist_key, track_key)
