-- Every record keeps taking over the smallest id that a neighbour has heard of.
WITH RECURSIVE
links AS (SELECT id1 AS here, id2 AS there FROM ingest_pairs WHERE matched
          UNION SELECT id2, id1 FROM ingest_pairs WHERE matched),
smallest(record_id, cluster_id) USING KEY (record_id) AS (
    SELECT id, id FROM (SELECT DISTINCT unnest([id1, id2]) AS id FROM ingest_pairs)
    UNION ALL
    SELECT there, min(news.cluster_id)
    FROM smallest AS news
    JOIN links ON here = news.record_id
    JOIN recurring.smallest AS so_far ON so_far.record_id = there
    WHERE news.cluster_id < so_far.cluster_id
    GROUP BY there)
SELECT record_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM smallest
