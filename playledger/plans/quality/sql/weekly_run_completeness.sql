-- uses: top_page_docs, library_page_docs
WITH tops AS (
    SELECT listener_id, run_at, count(items) AS lists FROM top_page_docs GROUP BY ALL
), saves AS (
    SELECT listener_id, run_at, sum(len(items))::BIGINT AS elements,
           max(total) FILTER (items IS NOT NULL) AS saved_total,
           bool_or((doc ->> '$.next') IS NULL) FILTER (items IS NOT NULL) AS ends
    FROM library_page_docs
    GROUP BY ALL
)
SELECT listener_id, run_at, coalesce(lists, 0) AS top_lists, coalesce(elements, 0) AS saved_items,
       saved_total, coalesce(ends, false) AS last_page_seen,
       coalesce(lists = 6 AND elements = saved_total AND ends, false) AS complete
FROM tops FULL JOIN saves USING (listener_id, run_at)
