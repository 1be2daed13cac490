-- uses: latest_slots, recent_artists
SELECT listener_id, list_pos, artist_id, a.artist_name, real_rank, plays,
       real_rank - list_pos AS gap
FROM latest_slots
JOIN dim_artist a USING (artist_id)
LEFT JOIN recent_artists USING (listener_id, artist_id)
WHERE item_kind = 'artist' AND time_range = 'short_term' AND list_pos <= 20
ORDER BY listener_id, list_pos
