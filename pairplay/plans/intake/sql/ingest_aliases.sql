SELECT pos, try_cast(f[1] AS BIGINT) AS alias_id, try_cast(f[2] AS BIGINT) AS canonical_id
FROM judged_alias_lines
WHERE reason IS NULL
