SELECT (row_number() OVER (ORDER BY listeners DESC, plays DESC, artist_id))::INTEGER AS place,
       artist_id,
       name,
       listeners,
       plays
FROM (SELECT artist_id, count(*) AS listeners, sum(plays)::BIGINT AS plays
      FROM canonicalize_plays WHERE plays > 0 GROUP BY artist_id)
LEFT JOIN artist_names USING (artist_id)
QUALIFY place <= 100
