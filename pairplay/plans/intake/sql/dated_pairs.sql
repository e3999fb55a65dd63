-- The well-formed pairs, with the line and the file they came from.
SELECT pos, file_name, file_time, line,
       try_cast(f[1] AS BIGINT) AS id1,
       try_cast(f[2] AS BIGINT) AS id2,
       [CASE WHEN x NOT IN ('?', 'NaN') THEN try_cast(x AS DOUBLE) END FOR x IN f[3:11]] AS scores,
       lower(f[12]) = 'true' AS matched
FROM judged_pair_lines
WHERE reason IS NULL
