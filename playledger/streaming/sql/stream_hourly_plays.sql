-- uses: distinct_staged
SELECT date_trunc('hour', played_at) AS hour_start,
       count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM distinct_staged
GROUP BY ALL
