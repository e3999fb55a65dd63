SELECT step / 2 AS threshold,
       count(*) FILTER (total >= step / 2 AND matched) AS tp,
       count(*) FILTER (total >= step / 2 AND NOT matched) AS fp,
       count(*) FILTER (total < step / 2 AND matched) AS fn,
       count(*) FILTER (total < step / 2 AND NOT matched) AS tn,
       tp / nullif(tp + fp, 0) AS match_precision,
       tp / nullif(tp + fn, 0) AS match_recall
FROM range(19) AS steps(step)
LEFT JOIN (SELECT matched, round(coalesce(list_sum(scores), 0), 6) AS total FROM ingest_pairs) ON true
GROUP BY step
