SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY listeners DESC, artist_id))::INTEGER AS place,
       artist_id,
       listeners
FROM (SELECT *
      FROM (SELECT DISTINCT user_id FROM play_totals ANTI JOIN user_factors USING (user_id)),
           (SELECT artist_id, count(*) AS listeners FROM play_totals WHERE plays > 0 GROUP BY artist_id))
ANTI JOIN play_totals USING (user_id, artist_id)
QUALIFY place <= 10
