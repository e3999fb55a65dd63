WITH
directed AS (SELECT * FROM artist_factors WHERE list_dot_product(features, features) > 0),
favourites AS (SELECT user_id, artist_id AS because_id, features
               FROM play_totals JOIN directed USING (artist_id)
               WHERE plays > 0
               QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) <= 5),
reasons AS (SELECT user_id, place, because_id, list_cosine_similarity(offer.features, liked.features) AS similarity
            FROM recommend_unheard JOIN directed AS offer USING (artist_id) JOIN favourites AS liked USING (user_id)
            QUALIFY row_number() OVER (PARTITION BY user_id, place ORDER BY round(similarity, 9) DESC, because_id) = 1)
SELECT * FROM recommend_unheard LEFT JOIN reasons USING (user_id, place)
