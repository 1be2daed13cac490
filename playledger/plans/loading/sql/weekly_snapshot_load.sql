-- uses: offered_slots
SELECT *
FROM offered_slots
ANTI JOIN fact_top USING (listener_id, snapshot_date, time_range, item_kind, list_pos)
