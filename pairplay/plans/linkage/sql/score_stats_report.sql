-- Going through text and DECIMAL rounds the figure's decimal digits, with halves away from zero.
SELECT i::INTEGER AS score_index, coalesce(n_present, 0) AS n_present, mean, stdev, max_score, min_score,
       '(count: ' || n_present
           || ', mean: ' || mean::VARCHAR::DECIMAL(38, 6)
           || ', stdev: ' || stdev::VARCHAR::DECIMAL(38, 6)
           || ', max: ' || max_score::VARCHAR::DECIMAL(38, 6)
           || ', min: ' || min_score::VARCHAR::DECIMAL(38, 6) || ')' AS summary
FROM range(9) AS indexes(i)
LEFT JOIN profile_linkage_files ON score_index = i
