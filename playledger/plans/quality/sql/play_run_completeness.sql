-- uses: play_page_docs
WITH announced AS (
    SELECT *, doc ->> '$.recenttracks."@attr".totalPages' AS written,
           CASE WHEN regexp_full_match(written, '[0-9]{1,9}') THEN written::BIGINT END AS total
    FROM play_page_docs
), runs AS (
    SELECT listener_id, run_kind, run_at, count(*) AS landed_pages, count(total) AS readable_pages,
           max(total) AS expected_pages, list(page_no) FILTER (total IS NOT NULL) AS numbers
    FROM announced
    GROUP BY ALL
), gaps AS (
    SELECT *, [n FOR n IN range(1, expected_pages + 1) IF NOT list_contains(numbers, n)] AS absent
    FROM runs
)
SELECT * EXCLUDE (numbers, absent), len(absent) AS missing_pages, list_min(absent) AS first_missing,
       coalesce(len(absent) = 0, false) AS complete
FROM gaps
