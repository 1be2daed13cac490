SELECT listener_id, time_range, item_kind, snapshot_date,
       if(item_kind = 'artist', artist_id, track_id) AS item_id, min(list_pos) AS best,
       dense_rank() OVER (PARTITION BY listener_id, time_range, item_kind ORDER BY snapshot_date)
           AS turn
FROM fact_top
WHERE item_kind IN ('artist', 'track')
GROUP BY listener_id, time_range, item_kind, snapshot_date, item_id
