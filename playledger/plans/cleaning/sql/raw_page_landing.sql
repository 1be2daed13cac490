SELECT source, listener_id, run_at, count(*) AS objects, sum(strlen(body))::BIGINT AS body_bytes,
       min(object_key) AS first_key, max(object_key) AS last_key
FROM (
    SELECT 'plays' AS source, * FROM play_pages
    UNION ALL BY NAME SELECT 'top' AS source, * FROM top_pages
    UNION ALL BY NAME SELECT 'library' AS source, * FROM library_pages
)
GROUP BY ALL
