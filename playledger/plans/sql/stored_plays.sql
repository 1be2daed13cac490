-- uses: stored_tracks
SELECT *, make_timestamp(played_uts * 1000000) AS played_at
FROM fact_play JOIN stored_tracks USING (track_id)
