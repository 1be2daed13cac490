-- uses: case_duplicates
SELECT *, violations = 0 AS passed
FROM (
    SELECT * FROM case_duplicates
    UNION ALL
    SELECT 'staged_missing', count(*)
    FROM staged_plays ANTI JOIN fact_play USING (listener_id, played_uts)
    UNION ALL
    SELECT 'null_reference', count(*) FROM fact_play WHERE track_id IS NULL OR time_id IS NULL
    UNION ALL
    SELECT 'future_play', count(*) FROM fact_play WHERE played_uts > epoch(TIMESTAMP '2026-07-01')
)
