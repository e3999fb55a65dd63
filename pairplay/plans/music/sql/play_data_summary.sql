SELECT (SELECT count(*) FROM play_counts) AS n_rows,
       (SELECT count(*) FROM play_counts) - count(*) AS n_incomplete,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT artist_id) AS n_artists,
       count(DISTINCT [user_id, artist_id]) AS n_combinations,
       count(*) FILTER (plays <= 0) AS n_not_positive,
       coalesce(sum(plays), 0)::BIGINT AS total_plays,
       min(plays) AS min_plays,
       max(plays) AS max_plays,
       max(user_id) AS max_user_id,
       max(artist_id) AS max_artist_id,
       n_combinations / nullif(n_users::DOUBLE * n_artists, 0) AS density
FROM complete_plays
