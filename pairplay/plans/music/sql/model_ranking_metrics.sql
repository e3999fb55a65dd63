SELECT user_id,
       count(*) AS n_relevant,
       count(place) AS n_hits,
       count(place) / count(*) AS recall,
       coalesce(1 / min(place), 0) AS reciprocal_rank,
       coalesce(sum(1 / log2(place + 1)), 0) / list_sum([1 / log2(i + 2) FOR i IN range(least(10, count(*)))]) AS ndcg
FROM prepare_training_table
SEMI JOIN user_factors USING (user_id)
LEFT JOIN recommend_top_n USING (user_id, artist_id)
WHERE plays > 0
GROUP BY user_id
