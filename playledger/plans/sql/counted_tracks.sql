SELECT t.*, (SELECT count(*) FROM fact_play f WHERE f.track_id = t.track_id) AS plays
FROM dim_track t
