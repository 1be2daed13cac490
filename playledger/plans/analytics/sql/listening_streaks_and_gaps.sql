WITH active AS (
    SELECT DISTINCT listener_id, make_timestamp(played_uts * 1000000)::DATE AS played_on
    FROM fact_play
    WHERE played_uts < epoch(TIMESTAMP '2026-07-01')
), islands AS (
    SELECT *,
           played_on - (row_number() OVER (PARTITION BY listener_id ORDER BY played_on))::INT
               AS island
    FROM active
), streaks AS (
    SELECT listener_id, min(played_on) AS opens, count(*)::INT AS span,
           max(played_on) + 1 AS closes,
           (lead(opens) OVER (PARTITION BY listener_id ORDER BY opens) - closes)::INT AS silence
    FROM islands
    GROUP BY listener_id, island
)
SELECT listener_id, sum(span)::BIGINT AS active_days,
       max(span) AS streak_days, first(opens ORDER BY span DESC, opens) AS streak_start,
       coalesce(max(silence), 0) AS gap_days,
       first(closes ORDER BY silence DESC, closes) FILTER (silence IS NOT NULL) AS gap_start
FROM streaks
GROUP BY ALL
