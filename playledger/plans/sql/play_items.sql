-- uses: play_page_docs
SELECT * EXCLUDE (doc, items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_pos
FROM play_page_docs
