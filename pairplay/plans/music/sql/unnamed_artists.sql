SELECT artist_id,
       CASE WHEN name IS NULL THEN 'not_listed' ELSE 'empty_name' END AS reason,
       count(*) AS n_users,
       sum(plays)::BIGINT AS plays
FROM canonicalize_plays
LEFT JOIN artist_names USING (artist_id)
WHERE coalesce(name, '') = ''
GROUP BY artist_id, reason
