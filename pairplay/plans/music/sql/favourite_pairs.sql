WITH favourites AS (SELECT user_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS fans FROM top_played)
SELECT a.artist_id AS artist_a,
       b.artist_id AS artist_b,
       count(*) AS n_users,
       count(*) / (a.fans + b.fans - count(*)) AS jaccard
FROM favourites AS a
JOIN favourites AS b ON a.user_id = b.user_id AND a.artist_id < b.artist_id
GROUP BY artist_a, artist_b, a.fans, b.fans
