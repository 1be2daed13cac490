SELECT listener_id, count(*) FILTER (in_library) AS saved,
       count(*) FILTER (in_library IS NOT TRUE) AS not_saved,
       0::BIGINT AS still_null, count(*) FILTER (in_library IS NULL) AS changed
FROM track_library
GROUP BY listener_id
