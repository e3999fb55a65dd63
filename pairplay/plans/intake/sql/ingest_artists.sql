SELECT pos,
       try_cast(f[1] AS BIGINT) AS artist_id,
       regexp_replace(array_to_string(f[2:], chr(9)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
FROM judged_artist_lines
WHERE reason IS NULL
