-- uses: raw_plays, marks
SELECT listener_id, date_trunc('month', make_timestamp(played_uts * 1000000))::DATE AS month_start,
       count(in_raw + in_fact) AS in_both,
       count(*) - count(in_fact) AS raw_only,
       count(*) - count(in_raw) AS fact_only,
       count(*) FILTER (in_fact IS NULL AND played_uts < mark) AS raw_only_below_mark
FROM (SELECT DISTINCT listener_id, played_uts, 1 AS in_raw FROM raw_plays)
FULL JOIN (SELECT DISTINCT listener_id, played_uts, 1 AS in_fact FROM fact_play)
    USING (listener_id, played_uts)
LEFT JOIN marks USING (listener_id)
WHERE listener_id IN (SELECT listener_id FROM play_pages)
GROUP BY ALL
