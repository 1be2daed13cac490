-- uses: distinct_staged
WITH gaps AS (
    SELECT *,
           played_uts - lag(played_uts) OVER (PARTITION BY listener_id ORDER BY played_uts) AS gap
    FROM distinct_staged
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 1800) OVER (PARTITION BY listener_id ORDER BY played_uts)
               AS pauses
    FROM gaps
)
SELECT listener_id, min(played_uts) AS start_uts, max(played_uts) AS end_uts, count(*) AS plays
FROM numbered
GROUP BY listener_id, pauses
