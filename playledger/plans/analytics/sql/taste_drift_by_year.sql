-- uses: yearly_counts
SELECT listener_id, play_year, count(present * past) AS kept_artists,
       count(*) - count(past) AS gained_artists, count(*) - count(present) AS lost_artists,
       coalesce(sum(present * past), 0) / sqrt(sum(present * present)) / sqrt(sum(past * past))
           AS similarity
FROM (SELECT listener_id, play_year, artist_id, plays AS present FROM yearly_counts)
FULL JOIN (SELECT listener_id, play_year + 1 AS play_year, artist_id, plays AS past
    FROM yearly_counts)
    USING (listener_id, play_year, artist_id)
GROUP BY ALL
HAVING count(present) > 0 AND count(past) > 0
