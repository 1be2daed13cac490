-- uses: raw_plays, stored_plays
WITH broken AS (
    SELECT *, count(*) OVER (PARTITION BY listener_id, played_uts) AS claims
    FROM fact_play ANTI JOIN dim_track USING (track_id)
), unloaded AS (
    SELECT DISTINCT listener_id, played_uts, artist_key, track_key
    FROM raw_plays ANTI JOIN stored_plays USING (listener_id, played_uts, artist_key, track_key)
), offered AS (
    SELECT listener_id, played_uts, count(*) AS offers,
           min(artist_key) AS artist, min(track_key) AS track
    FROM unloaded
    GROUP BY ALL
)
SELECT play_id,
       CASE WHEN offers IS NULL THEN 'no_evidence'
            WHEN offers = 1 AND claims = 1 THEN 'restored' ELSE 'ambiguous' END AS outcome,
       if(outcome = 'restored', artist, NULL) AS artist_key,
       if(outcome = 'restored', track, NULL) AS track_key
FROM broken LEFT JOIN offered USING (listener_id, played_uts)
