SELECT pos, id1, id2, one.cluster_id,
       [least(id1, id2), greatest(id1, id2)]
           IN (SELECT [least(id1, id2), greatest(id1, id2)] FROM ingest_pairs WHERE matched) AS is_direct
FROM ingest_pairs
JOIN match_clusters AS one ON one.record_id = id1
JOIN match_clusters AS other ON other.record_id = id2
WHERE NOT matched AND one.cluster_id = other.cluster_id
