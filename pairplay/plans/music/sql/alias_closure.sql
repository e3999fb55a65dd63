-- Chains are walked backwards from their ends; an alias that this never reaches has no end.
WITH RECURSIVE
moves AS (SELECT * FROM resolve_aliases WHERE alias_id != canonical_id),
ending(id, final_id, hops) AS (
    SELECT DISTINCT canonical_id, canonical_id, 0::BIGINT
    FROM resolve_aliases
    WHERE canonical_id NOT IN (SELECT alias_id FROM moves)
    UNION ALL
    SELECT alias_id, final_id, hops + 1 FROM ending JOIN moves ON canonical_id = id)
SELECT alias_id, final_id, hops, id IS NULL AS is_cyclic FROM resolve_aliases LEFT JOIN ending ON id = alias_id
