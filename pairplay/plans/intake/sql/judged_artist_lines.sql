-- Every artist line with its fields and the reason, if any, why it is malformed.
SELECT *,
       CASE WHEN len(f) < 2 THEN 'field_count'
            WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS INTEGER) IS NOT NULL)
                THEN 'bad_integer'
       END AS reason
FROM (SELECT *, string_split(line, chr(9)) AS f FROM artist_lines)
