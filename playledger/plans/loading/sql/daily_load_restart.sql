-- uses: distinct_staged
WITH earlier AS (
    SELECT listener_id, count(*) AS plays, max(played_uts) AS mark FROM fact_play GROUP BY ALL
)
SELECT e.listener_id, plays AS plays_before, plays AS plays_after_stop,
       plays + count(played_uts) AS plays_after_restart,
       plays + count(played_uts) AS plays_after_rerun,
       mark AS mark_after_stop, coalesce(max(played_uts), mark) AS mark_after_restart
FROM earlier e LEFT JOIN distinct_staged s ON s.listener_id = e.listener_id AND played_uts > mark
GROUP BY e.listener_id, plays, mark
