-- Every play line with its fields and the reason, if any, why it is malformed.
SELECT *,
       CASE WHEN len(f) != 3 THEN 'field_count'
            WHEN NOT list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL
                                    FOR x IN f])
                THEN 'bad_integer'
       END AS reason
FROM (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM play_lines)
