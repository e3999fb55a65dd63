SELECT user_id,
       count(*) AS n_artists,
       sum(totals.plays)::BIGINT AS plays,
       max(totals.plays) AS max_plays,
       median(totals.plays)::DOUBLE AS median_plays,
       list_sum(list(totals.plays ORDER BY totals.plays DESC)[1:5]) / sum(totals.plays) AS favourite_share
FROM play_totals AS totals
WHERE totals.plays > 0
GROUP BY user_id
