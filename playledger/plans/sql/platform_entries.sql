-- uses: top_entries, saved_entries
SELECT *,
       row_number() OVER (ORDER BY run_at, listener_id, part, page_no, item_pos, object_key) AS turn
FROM (
    SELECT * EXCLUDE (item), if(item_kind = 'artist', 1, 2) AS part, list_pos AS item_pos,
           list_position(['short_term', 'medium_term', 'long_term'], time_range) AS page_no
    FROM top_entries
    WHERE time_range IN ('short_term', 'medium_term', 'long_term')
    UNION ALL BY NAME
    SELECT * EXCLUDE (item), 3 AS part FROM saved_entries
)
