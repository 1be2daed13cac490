-- uses: case_duplicates, top_page_docs
WITH collected AS (
    SELECT listener_id, collected_on AS snapshot_date, sum(coalesce(len(items), 0)) AS elements
    FROM (
        SELECT * FROM top_page_docs
        QUALIFY run_at = max(run_at) OVER (PARTITION BY listener_id, collected_on)
    )
    GROUP BY ALL
), differences AS (
    SELECT abs(elements - count(top_id)) AS difference
    FROM collected LEFT JOIN fact_top USING (listener_id, snapshot_date)
    GROUP BY listener_id, snapshot_date, elements
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT * FROM case_duplicates
    UNION ALL
    SELECT 'top_rows_mismatch', coalesce(sum(difference), 0)::BIGINT FROM differences
    UNION ALL
    SELECT 'null_reference', count(*)
    FROM fact_top
    WHERE item_kind = 'artist' AND artist_id IS NULL OR item_kind = 'track' AND track_id IS NULL
)
