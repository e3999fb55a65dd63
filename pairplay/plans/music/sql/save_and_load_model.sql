SELECT 'user' AS side, user_id AS id, features FROM user_factors
UNION ALL
SELECT 'artist', artist_id, features FROM artist_factors
