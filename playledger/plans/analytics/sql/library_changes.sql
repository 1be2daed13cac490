-- uses: saved_entries, complete_runs
WITH steps AS (
    SELECT *, lag(run_at) OVER (PARTITION BY listener_id ORDER BY run_at) AS previous_run_at
    FROM complete_runs
    QUALIFY previous_run_at IS NOT NULL
)
SELECT s.listener_id, s.run_at, artist_key, track_key, previous_run_at,
       if(max(e.run_at) = s.run_at, 'added', 'removed') AS change
FROM steps s
JOIN saved_entries e ON e.listener_id = s.listener_id AND e.run_at IN (s.run_at, previous_run_at)
GROUP BY s.listener_id, s.run_at, artist_key, track_key, previous_run_at
HAVING count(DISTINCT e.run_at) = 1
