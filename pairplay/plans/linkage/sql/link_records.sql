WITH RECURSIVE
chosen AS (SELECT threshold FROM threshold_sweep
           ORDER BY coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) DESC, threshold DESC LIMIT 1),
accepted AS (SELECT id1, id2 FROM ingest_pairs, chosen WHERE round(coalesce(list_sum(scores), 0), 6) >= threshold),
ways AS (SELECT id1 AS here, id2 AS there FROM accepted UNION SELECT id2, id1 FROM accepted),
persons(record_id, person_id) USING KEY (record_id) AS (
    SELECT record_id, record_id FROM match_clusters
    UNION ALL
    SELECT there, min(news.person_id)
    FROM persons AS news
    JOIN ways ON here = news.record_id
    JOIN recurring.persons AS so_far ON so_far.record_id = there
    WHERE news.person_id < so_far.person_id
    GROUP BY there),
sized AS (SELECT record_id, threshold, person_id AS cluster_id,
                 count(*) OVER (PARTITION BY person_id) AS cluster_size,
                 flagged.cluster_size AS flagged_size,
                 count(*) OVER (PARTITION BY person_id, flagged.cluster_id) AS n_shared
          FROM persons JOIN match_clusters AS flagged USING (record_id), chosen)
SELECT *, n_shared / cluster_size AS cluster_precision, n_shared / flagged_size AS cluster_recall FROM sized
