WITH
by_score AS (SELECT user_id, score, count(*) FILTER (plays > 0) AS positives, count(*) - positives AS negatives
             FROM model_scores LEFT JOIN play_totals USING (user_id, artist_id)
             GROUP BY user_id, score),
placed AS (SELECT *, sum(negatives) OVER (PARTITION BY user_id ORDER BY score) - negatives / 2 AS beaten FROM by_score)
SELECT user_id,
       sum(positives)::BIGINT AS n_positive,
       sum(negatives)::BIGINT AS n_negative,
       sum(positives * beaten) / (n_positive * n_negative) AS auc
FROM placed
GROUP BY user_id
HAVING n_positive > 0 AND n_negative > 0
