-- uses: library_page_docs
SELECT listener_id, run_at
FROM library_page_docs
GROUP BY ALL
HAVING coalesce(sum(len(items)), 0) = max(total)
