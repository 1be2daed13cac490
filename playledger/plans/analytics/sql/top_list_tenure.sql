-- uses: list_items
SELECT listener_id, time_range, item_kind, item_id,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS snapshots, min(best) AS best_pos, bool_or(is_latest) AS ongoing
FROM (
    SELECT *,
           turn = max(turn) OVER (PARTITION BY listener_id, time_range, item_kind) AS is_latest,
           turn - row_number() OVER (
               PARTITION BY listener_id, time_range, item_kind, item_id ORDER BY turn
           ) AS spell
    FROM list_items
)
WHERE item_id IS NOT NULL
GROUP BY listener_id, time_range, item_kind, item_id, spell
