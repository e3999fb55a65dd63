-- Two spellings are within one typo if a wildcard, in place of a character or beside one, makes them equal.
WITH credited AS (SELECT artist_id, sum(plays) AS total FROM canonicalize_plays GROUP BY artist_id),
artists AS (SELECT * EXCLUDE (total) REPLACE (coalesce(total, 0)::BIGINT AS plays)
            FROM spelled_artists LEFT JOIN credited USING (artist_id)),
patterns AS (SELECT artist_id, canonical_id,
                    md5(left(spelling, i) || chr(10) || substr(spelling, i + 1 + width)) AS pattern
             FROM artists, range(length(spelling) + 1) AS places(i), range(2) AS widths(width)),
neighbours AS (SELECT DISTINCT one.artist_id, other.artist_id AS suggested_id
               FROM patterns AS one JOIN patterns AS other USING (pattern)
               WHERE coalesce(other.canonical_id, other.artist_id) = other.artist_id)
SELECT own.artist_id, own.name, own.plays,
       suggested_id, best.name AS suggested_name, best.plays AS suggested_plays, own.canonical_id,
       least(length(own.spelling), length(best.spelling)) < 6 AS is_short
FROM neighbours
JOIN artists AS own USING (artist_id)
JOIN artists AS best ON best.artist_id = suggested_id
QUALIFY row_number() OVER (PARTITION BY own.artist_id ORDER BY best.plays DESC, suggested_id) = 1
    AND best.spelling != own.spelling AND best.plays > own.plays
