-- uses: play_items
SELECT * EXCLUDE (item),
       (item ->> '$.date.uts')::BIGINT AS played_uts,
       coalesce(item ->> '$.name', '') AS track_name,
       coalesce(item ->> '$.artist."#text"', '') AS artist_name,
       coalesce(item ->> '$.album."#text"', '') AS album,
       coalesce(item ->> '$.mbid', '') AS track_mbid,
       coalesce(item ->> '$.artist.mbid', '') AS artist_mbid,
       lower(artist_name) AS artist_key,
       lower(track_name) AS track_key,
       make_timestamp(played_uts * 1000000) AS played_at
FROM play_items
WHERE regexp_full_match(item ->> '$.date.uts', '[0-9]{1,10}')
