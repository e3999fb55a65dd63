WITH counted AS (SELECT artist_id,
                        count(earlier.plays) AS listeners_before,
                        count(delivery.plays) AS listeners_now,
                        count(*) - count(earlier.plays) AS new_listeners
                 FROM (SELECT * FROM canonicalize_plays WHERE plays > 0) AS earlier
                 FULL JOIN (SELECT * FROM prepare_training_table WHERE plays > 0) AS delivery USING (user_id, artist_id)
                 GROUP BY artist_id),
expected AS (SELECT *, listeners_before * sum(listeners_now) OVER () / greatest(sum(listeners_before) OVER (), 1)
                           AS expected_listeners
             FROM counted)
SELECT *, (listeners_now - expected_listeners) / sqrt(expected_listeners + 1) AS surprise FROM expected
