-- Every alias line with its fields and the reason, if any, why it gives no row.
SELECT *,
       CASE WHEN f[1] = '' THEN 'empty_alias'
            WHEN len(f) < 2 THEN 'field_count'
            WHEN NOT list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL
                                    FOR x IN f[1:2]])
                THEN 'bad_integer'
       END AS reason
FROM (SELECT *, string_split(line, chr(9)) AS f FROM alias_lines)
