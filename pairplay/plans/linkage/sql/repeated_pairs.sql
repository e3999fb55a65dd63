SELECT least(id1, id2) AS low_id,
       greatest(id1, id2) AS high_id,
       count(*) AS n_rows,
       count(*) FILTER (matched) AS n_matched,
       count(DISTINCT scores) AS n_versions,
       count(DISTINCT matched) = 2 AS flags_differ
FROM ingest_pairs
GROUP BY low_id, high_id
HAVING n_rows > 1
