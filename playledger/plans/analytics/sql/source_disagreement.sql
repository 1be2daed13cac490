-- uses: latest_slots, recent_artists
SELECT listener_id, artist_id, list_pos,
       CASE WHEN plays IS NULL THEN 'top_only' WHEN list_pos IS NULL THEN 'plays_only'
           ELSE 'both' END
           AS region,
       artist_name, plays
FROM (
    SELECT * FROM latest_slots JOIN dim_artist USING (artist_id)
    WHERE item_kind = 'artist' AND time_range = 'short_term'
)
FULL JOIN recent_artists USING (listener_id, artist_id, artist_name)
ORDER BY listener_id, list_pos NULLS LAST, plays DESC NULLS LAST, artist_id
