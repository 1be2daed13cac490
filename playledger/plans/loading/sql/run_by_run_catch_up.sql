-- uses: marks, staged
WITH offers AS (
    SELECT DISTINCT listener_id, run_at, played_uts, artist_key, track_key FROM staged
), runs AS (
    SELECT listener_id, run_at,
           greatest(mark, (
               SELECT max(played_uts) FROM offers o
               WHERE o.listener_id = r.listener_id AND o.run_at < r.run_at
           )) AS mark_before
    FROM (SELECT DISTINCT listener_id, run_at FROM offers) r JOIN marks USING (listener_id)
)
SELECT listener_id, run_at, mark_before, count(*) AS offered,
       count(*) FILTER (played_uts > mark_before) AS loaded,
       greatest(mark_before, max(played_uts)) AS mark_after,
       if(loaded = 0, 'skipped', 'loaded') AS status
FROM offers JOIN runs USING (listener_id, run_at)
GROUP BY listener_id, run_at, mark_before
