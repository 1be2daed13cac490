-- uses: top_items, library_items, complete_runs, saved_entries
WITH runs AS (
    SELECT *, if(run_at = max(run_at) OVER (PARTITION BY listener_id), 1, 2) AS load_no
    FROM (SELECT listener_id, run_at FROM top_pages
          UNION SELECT listener_id, run_at FROM library_pages)
), mirrored AS (
    SELECT *, (SELECT max(run_at) FROM complete_runs c
               WHERE c.listener_id = r.listener_id AND (load_no = 2 OR c.run_at = r.run_at))
           AS library_run_at
    FROM runs r
)
SELECT listener_id, run_at, load_no,
       (SELECT count(*) FROM top_items
        WHERE listener_id = r.listener_id AND run_at = r.run_at AND item_kind = 'artist')
           AS top_artists,
       (SELECT count(*) FROM top_items
        WHERE listener_id = r.listener_id AND run_at = r.run_at AND item_kind = 'track')
           AS top_tracks,
       (SELECT count(*) FROM library_items WHERE listener_id = r.listener_id AND run_at = r.run_at)
           AS saved_tracks,
       library_run_at,
       if(library_run_at IS NULL,
          (SELECT count(*) FROM track_library WHERE listener_id = r.listener_id AND in_library),
          (SELECT count(*)
           FROM (SELECT DISTINCT listener_id, run_at, artist_key, track_key FROM saved_entries)
           WHERE listener_id = r.listener_id AND run_at = library_run_at)) AS saved_after
FROM mirrored r
