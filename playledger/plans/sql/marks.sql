SELECT listener_id, max(played_uts) AS mark FROM fact_play GROUP BY ALL
