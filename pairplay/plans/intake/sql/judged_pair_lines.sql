-- Every linkage line that is not a header, with its fields and the reason, if any, why it is malformed.
SELECT *,
       CASE WHEN len(f) < 12 THEN 'field_count'
            WHEN NOT list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL
                                    FOR x IN f[1:2]])
                THEN 'bad_integer'
            WHEN NOT list_bool_and([x IN ('?', 'NaN')
                                    OR (regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                                        AND coalesce(isfinite(try_cast(x AS DOUBLE)), false))
                                    FOR x IN f[3:11]])
                THEN 'bad_score'
            WHEN NOT regexp_full_match(f[12], '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]') THEN 'bad_flag'
       END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM pair_lines WHERE NOT contains(line, 'id_1'))
