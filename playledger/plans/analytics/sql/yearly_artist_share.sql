-- uses: yearly_counts
SELECT y.*,
       CASE WHEN active.play_year IS NOT NULL THEN coalesce(past.share, 0) END AS previous_share
FROM yearly_counts y
LEFT JOIN (SELECT DISTINCT listener_id, play_year FROM yearly_counts) active
    ON active.listener_id = y.listener_id AND active.play_year = y.play_year - 1
LEFT JOIN yearly_counts past
    ON past.listener_id = y.listener_id AND past.play_year = y.play_year - 1
   AND past.artist_id = y.artist_id
