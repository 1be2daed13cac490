-- uses: offered_slots
WITH slots AS (
    SELECT listener_id, snapshot_date, top_id FROM fact_top
    UNION ALL
    SELECT listener_id, snapshot_date, NULL
    FROM offered_slots
    ANTI JOIN fact_top USING (listener_id, snapshot_date, time_range, item_kind, list_pos)
)
SELECT listener_id, snapshot_date, count(top_id) AS slots_before, count(top_id) AS slots_after_stop,
       count(*) AS slots_after_restart, count(*) AS slots_after_rerun,
       (SELECT count(*) FROM track_library l WHERE l.listener_id = slots.listener_id AND in_library)
           AS saved_after_stop
FROM slots
GROUP BY listener_id, snapshot_date
