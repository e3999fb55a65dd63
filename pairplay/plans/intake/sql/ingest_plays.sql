SELECT pos,
       try_cast(f[1] AS BIGINT) AS user_id,
       try_cast(f[2] AS BIGINT) AS artist_id,
       try_cast(f[3] AS BIGINT) AS plays
FROM judged_play_lines
WHERE reason IS NULL
