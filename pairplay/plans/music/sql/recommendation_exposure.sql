SELECT artist_id,
       count(place) AS n_lists,
       count(*) FILTER (place = 1) AS n_first,
       count(plays) AS listeners,
       count(place + plays) AS n_known
FROM artist_factors
LEFT JOIN (SELECT * FROM recommend_top_n
           FULL JOIN (SELECT * FROM play_totals WHERE plays > 0) USING (user_id, artist_id)) USING (artist_id)
GROUP BY artist_id
