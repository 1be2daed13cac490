-- uses: top_page_docs, top_items
SELECT listener_id, time_range, item_kind, list_pos, collected_on,
       item ->> '$.name' AS item_name, item ->> '$.id' AS platform_id
FROM top_items
WHERE object_key IN (
    SELECT first(object_key ORDER BY collected_on DESC, run_at, object_key)
    FROM top_page_docs
    WHERE items IS NOT NULL
    GROUP BY listener_id, time_range, item_kind
)
