WITH links AS (SELECT id1 AS record_id, id2 AS other_id FROM ingest_pairs WHERE matched AND id1 != id2
               UNION SELECT id2, id1 FROM ingest_pairs WHERE matched AND id1 != id2)
SELECT cluster_id,
       cluster_size,
       (sum(degree) // 2)::BIGINT AS n_links,
       n_links / (cluster_size * (cluster_size - 1) / 2) AS density,
       first(record_id ORDER BY degree DESC, record_id) AS hub_id,
       max(degree) / n_links AS hub_share
FROM (SELECT record_id, count(*) AS degree FROM links GROUP BY record_id)
JOIN match_clusters USING (record_id)
GROUP BY cluster_id, cluster_size
