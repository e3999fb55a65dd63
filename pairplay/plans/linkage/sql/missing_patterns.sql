SELECT array_to_string([(x IS NULL)::INTEGER FOR x IN scores], '') AS missing_pattern,
       count(*) AS n_pairs,
       count(*) FILTER (matched) AS n_matched,
       count(*) / sum(count(*)) OVER () AS share
FROM ingest_pairs
GROUP BY missing_pattern
