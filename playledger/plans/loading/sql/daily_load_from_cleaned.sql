-- uses: kept_plays, marks
WITH cleaned AS (
    SELECT * FROM kept_plays WHERE run_kind = 'incremental'
), added AS (
    SELECT DISTINCT listener_id, played_uts, artist_key, track_key
    FROM cleaned JOIN marks USING (listener_id) WHERE played_uts > mark
), fact AS (
    SELECT listener_id, played_uts FROM fact_play UNION ALL SELECT listener_id, played_uts FROM added
), lost AS (
    SELECT * FROM cleaned ANTI JOIN fact USING (listener_id, played_uts)
)
SELECT listener_id,
       (SELECT count(*) FROM cleaned WHERE listener_id = l.listener_id) AS cleaned_plays,
       (SELECT count(*) FROM added WHERE listener_id = l.listener_id) AS plays_added,
       (SELECT count(*) FROM fact WHERE listener_id = l.listener_id) AS fact_rows,
       (SELECT count(*) FROM lost WHERE listener_id = l.listener_id) AS still_missing
FROM (SELECT DISTINCT listener_id FROM play_pages WHERE run_kind = 'incremental') l
