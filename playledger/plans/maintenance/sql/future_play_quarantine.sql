SELECT listener_id, count(*) FILTER (is_future) AS future_plays, max(played_uts) AS mark_before,
       max(played_uts) FILTER (NOT is_future) AS mark_after
FROM (SELECT *, played_uts > epoch(TIMESTAMP '2026-07-01') AS is_future FROM fact_play)
GROUP BY listener_id
HAVING future_plays > 0
