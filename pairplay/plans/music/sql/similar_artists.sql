WITH
directed AS (SELECT *, sqrt(list_dot_product(features, features)) AS length FROM artist_factors WHERE length > 0),
cosines AS (SELECT a.artist_id,
                   b.artist_id AS similar_id,
                   list_dot_product(a.features, b.features) / (a.length * b.length) AS similarity
            FROM directed AS a JOIN directed AS b ON a.artist_id != b.artist_id),
nearest AS (SELECT *, (row_number() OVER (PARTITION BY artist_id
                                          ORDER BY round(similarity, 9) DESC, similar_id))::INTEGER AS place
            FROM cosines QUALIFY place <= 10)
SELECT nearest.artist_id, place, similar_id, name AS similar_name, similarity
FROM nearest
LEFT JOIN artist_names AS listed ON listed.artist_id = similar_id
