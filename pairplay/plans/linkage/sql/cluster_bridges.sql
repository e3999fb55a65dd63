-- For every link, walk from its low end without using it.
WITH RECURSIVE
edges AS (SELECT DISTINCT least(id1, id2) AS low_id, greatest(id1, id2) AS high_id
          FROM ingest_pairs WHERE matched AND id1 != id2),
ways AS (SELECT low_id AS here, high_id AS there FROM edges UNION ALL SELECT high_id, low_id FROM edges),
reached(low_id, high_id, record_id) AS (
    SELECT low_id, high_id, low_id FROM edges
    UNION
    SELECT low_id, high_id, there FROM reached JOIN ways ON here = record_id WHERE (here, there) != (low_id, high_id)),
sides AS (SELECT low_id, high_id, count(*) AS low_size FROM reached
          GROUP BY low_id, high_id HAVING NOT bool_or(record_id = high_id))
SELECT low_id, high_id, cluster_id, low_size, cluster_size - low_size AS high_size
FROM sides JOIN match_clusters ON record_id = low_id
