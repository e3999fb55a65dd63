SELECT file_name,
       score_index,
       count(score) AS n_present,
       count(*) - count(score) AS n_missing,
       avg(score) AS mean,
       stddev_pop(score) AS stdev,
       coalesce(sum(score), 0) AS total,
       coalesce(sum(score * score), 0) AS sum_squares,
       min(score) AS min_score,
       max(score) AS max_score
FROM score_values
GROUP BY file_name, score_index
