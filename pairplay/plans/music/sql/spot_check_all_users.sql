WITH
preferred AS (SELECT user_id, place, artist_id FROM top_played SEMI JOIN user_factors USING (user_id)),
predicted AS (SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INTEGER AS new_place, artist_id
              FROM recommend_top_n
              SEMI JOIN preferred USING (user_id)
              ANTI JOIN preferred AS taken USING (user_id, artist_id)
              QUALIFY new_place <= 5)
SELECT user_id, list_name, place, artist_id, name
FROM (SELECT *, 'preferred' AS list_name FROM preferred UNION ALL SELECT *, 'predicted' FROM predicted)
LEFT JOIN artist_names USING (artist_id)
