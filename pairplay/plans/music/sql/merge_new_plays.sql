SELECT user_id,
       artist_id,
       coalesce(earlier.plays, 0) + coalesce(delivery.plays, 0) AS plays,
       CASE WHEN delivery.plays IS NULL THEN 'kept'
            WHEN earlier.plays IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM canonicalize_plays AS earlier
FULL JOIN prepare_training_table AS delivery USING (user_id, artist_id)
