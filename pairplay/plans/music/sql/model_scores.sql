-- The score of every user for every artist, by brute force.
SELECT user_id, artist_id, list_dot_product(users.features, artists.features) AS score
FROM user_factors AS users, artist_factors AS artists
