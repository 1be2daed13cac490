WITH gaps AS (
    SELECT *,
           played_uts - lag(played_uts) OVER (PARTITION BY listener_id ORDER BY played_uts) AS gap
    FROM fact_play
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY listener_id ORDER BY played_uts)
               AS session_no
    FROM gaps
)
SELECT listener_id, session_no, min(played_uts) AS start_uts, max(played_uts) AS end_uts,
       count(*) AS plays, count(DISTINCT track_id) AS tracks
FROM numbered
GROUP BY ALL
