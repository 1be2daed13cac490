-- uses: list_items
WITH dates AS (
    SELECT listener_id, time_range, item_kind, turn, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY listener_id, time_range, item_kind ORDER BY turn)
               AS previous_date
    FROM (SELECT DISTINCT * EXCLUDE (item_id, best) FROM list_items)
), present AS (
    SELECT listener_id, time_range, item_kind, turn, item_id, best AS list_pos FROM list_items
), past AS (
    SELECT listener_id, time_range, item_kind, turn + 1 AS turn, item_id, best AS previous_pos
    FROM list_items
)
SELECT listener_id, time_range, item_kind, snapshot_date, item_id, previous_date,
       list_pos, previous_pos, previous_pos - list_pos AS change,
       CASE WHEN list_pos IS NULL THEN 'dropped' WHEN previous_pos IS NULL THEN 'new'
            WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'same' END AS movement
FROM present
FULL JOIN past USING (listener_id, time_range, item_kind, turn, item_id)
JOIN dates USING (listener_id, time_range, item_kind, turn)
WHERE item_id IS NOT NULL AND previous_date IS NOT NULL
