-- uses: artist_clusters
SELECT c.artist_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       artist_name AS cluster_name
FROM artist_clusters c JOIN dim_artist a ON a.artist_id = cluster_id
