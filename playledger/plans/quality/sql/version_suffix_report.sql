-- uses: counted_tracks
WITH dashed AS (
    SELECT *, strpos(reverse(track_name), ' - ') AS from_end,
           lower(right(track_name, from_end - 1)) AS suffix,
           lower(left(track_name, length(track_name) - from_end - 2)) AS base
    FROM counted_tracks
    WHERE contains(track_name, ' - ')
), versions AS (
    SELECT *, CASE WHEN suffix LIKE '%remaster%' THEN 'remaster'
                   WHEN suffix = 'live' OR suffix LIKE 'live %' THEN 'live'
                   WHEN suffix = 'radio edit' THEN 'radio_edit' END AS version
    FROM dashed
)
SELECT v.track_id, version, min(b.track_id) AS base_track_id, v.plays,
       arg_min(b.plays, b.track_id) AS base_plays
FROM versions v LEFT JOIN counted_tracks b
    ON b.artist_id = v.artist_id AND lower(b.track_name) = base
WHERE version IS NOT NULL
GROUP BY ALL
