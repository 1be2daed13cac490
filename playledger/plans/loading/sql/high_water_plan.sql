-- uses: marks, staged
SELECT listener_id, mark, mark + 1 AS fetch_from, new_rows, old_rows,
       CASE WHEN mark IS NULL THEN 'needs_backfill' WHEN new_rows = 0 THEN 'skip' ELSE 'load' END
           AS status,
       coalesce(mark > epoch(TIMESTAMP '2026-07-01'), false) AS frozen
FROM (
    SELECT listener_id, mark,
           count(stage_id) FILTER (mark IS NULL OR played_uts > mark) AS new_rows,
           count(stage_id) FILTER (played_uts <= mark) AS old_rows
    FROM marks FULL JOIN staged USING (listener_id)
    GROUP BY ALL
)
