SELECT * FROM fact_top QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY listener_id)
