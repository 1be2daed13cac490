-- uses: play_page_docs, raw_plays, marks
WITH pages AS (
    SELECT *, doc ->> '$.recenttracks."@attr".totalPages' AS announced,
           CASE WHEN regexp_full_match(announced, '[0-9]{1,9}') THEN announced::INT END AS total
    FROM play_page_docs WHERE run_kind = 'incremental'
), plays AS (
    SELECT * FROM raw_plays
    WHERE object_key IN (SELECT object_key FROM pages WHERE total IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY listener_id, run_at, played_uts, track_name
        ORDER BY page_no, item_pos, object_key
    ) = 1
), runs AS (
    SELECT listener_id, run_at, count(*) - count(total) AS unreadable_pages,
           count(DISTINCT page_no) FILTER (total IS NOT NULL AND page_no BETWEEN 1 AND highest)
               IS NOT DISTINCT FROM max(total) AS complete
    FROM (SELECT *, max(total) OVER (PARTITION BY listener_id, run_at) AS highest FROM pages)
    GROUP BY ALL
), judged AS (
    SELECT *,
           CASE WHEN mark IS NULL THEN 'needs_backfill'
                WHEN EXISTS (
                    FROM runs e
                    WHERE e.listener_id = r.listener_id AND e.run_at < r.run_at AND NOT e.complete
                ) THEN 'held'
                WHEN NOT complete THEN 'failed' END AS stopped
    FROM runs r LEFT JOIN marks USING (listener_id)
), admitted AS (
    SELECT * FROM plays JOIN judged USING (listener_id, run_at) WHERE stopped IS NULL
), added AS (
    SELECT DISTINCT listener_id, run_at, played_uts, artist_key, track_key
    FROM admitted p
    WHERE played_uts > mark AND NOT EXISTS (
        FROM admitted e
        WHERE e.listener_id = p.listener_id AND e.run_at < p.run_at AND e.played_uts >= p.played_uts
    )
)
SELECT listener_id, run_at,
       coalesce(stopped, if(count(played_uts) > 0, 'loaded', 'skipped')) AS status,
       unreadable_pages, count(played_uts) AS plays_added,
       greatest(mark, max(max(played_uts)) OVER (PARTITION BY listener_id ORDER BY run_at))
           AS mark_after
FROM judged LEFT JOIN added USING (listener_id, run_at)
GROUP BY listener_id, run_at, stopped, unreadable_pages, mark
