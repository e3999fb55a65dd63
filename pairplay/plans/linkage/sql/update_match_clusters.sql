SELECT * FROM match_clusters
