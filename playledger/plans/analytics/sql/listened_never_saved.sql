-- uses: stored_tracks, stored_plays
SELECT listener_id, artist_key, track_key, count(*) AS plays, max(played_uts) AS last_played_uts
FROM stored_plays
ANTI JOIN (SELECT * FROM track_library JOIN stored_tracks USING (track_id) WHERE in_library)
    USING (listener_id, artist_key, track_key)
WHERE listener_id IN (SELECT listener_id FROM track_library)
GROUP BY ALL
