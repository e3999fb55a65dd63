SELECT request_id, user_id, place, artist_id, score
FROM (SELECT DISTINCT request_id, user_id FROM lookup_requests)
JOIN recommend_top_n USING (user_id)
