-- uses: distinct_staged
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_key))::INT
           AS chart_rank,
       artist_key, count(*) AS plays
FROM (
    SELECT artist_key,
           played_at::DATE - dayofweek(played_at)::INT - unnest([0, 7, 14, 21]) AS window_start
    FROM distinct_staged
)
GROUP BY window_start, artist_key
QUALIFY chart_rank <= 50
