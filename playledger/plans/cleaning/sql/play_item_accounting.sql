-- uses: play_page_docs, play_items
WITH page_counts AS (
    SELECT listener_id, run_kind, run_at, count(*) AS pages,
           count(*) - count(items) AS unreadable_pages
    FROM play_page_docs
    GROUP BY ALL
), classified AS (
    SELECT *, item ->> '$.date.uts' AS uts, regexp_full_match(uts, '[0-9]{1,10}') AS dated,
           (try_cast(uts AS BIGINT), coalesce(item ->> '$.name', '')) AS play
    FROM play_items
)
SELECT listener_id, run_kind, run_at, pages, unreadable_pages,
       count(item_pos) AS items,
       count(item_pos) - count(uts) AS undated,
       count(*) FILTER (NOT dated) AS bad_instant,
       count(*) FILTER (dated) - count(DISTINCT play) FILTER (dated) AS duplicates,
       count(DISTINCT play) FILTER (dated) AS kept
FROM page_counts LEFT JOIN classified USING (listener_id, run_kind, run_at)
GROUP BY ALL
