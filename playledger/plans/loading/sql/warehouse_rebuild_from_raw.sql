-- uses: kept_plays, top_entries, saved_entries
SELECT artist_key, count(DISTINCT track_key) AS tracks,
       count(DISTINCT (listener_id, played_uts, track_key)) FILTER (origin = 'plays') AS plays,
       bool_or(origin = 'top') AS in_top, bool_or(origin = 'library') AS in_saved
FROM (
    SELECT 'plays' AS origin, artist_key, track_key, listener_id, played_uts FROM kept_plays
    UNION ALL SELECT 'top', artist_key, track_key, NULL, NULL FROM top_entries
    UNION ALL SELECT 'library', artist_key, track_key, NULL, NULL FROM saved_entries
)
GROUP BY ALL
