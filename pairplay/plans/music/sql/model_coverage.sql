WITH
played AS (SELECT 'user' AS side, user_id AS id, plays FROM prepare_training_table
           UNION ALL SELECT 'artist', artist_id, plays FROM prepare_training_table),
cold AS (SELECT * FROM played ANTI JOIN save_and_load_model USING (side, id)),
idle AS (SELECT * FROM save_and_load_model ANTI JOIN played USING (side, id))
SELECT side,
       (SELECT count(DISTINCT id) FROM played WHERE side = sides.side) AS n_played,
       (SELECT count(*) FROM save_and_load_model WHERE side = sides.side) AS n_model,
       (SELECT count(DISTINCT id) FROM cold WHERE side = sides.side) AS n_cold,
       (SELECT count(*) FROM idle WHERE side = sides.side) AS n_idle,
       (SELECT count(*) FROM cold WHERE side = sides.side) AS cold_rows,
       (SELECT coalesce(sum(plays), 0)::BIGINT FROM cold WHERE side = sides.side) AS cold_plays
FROM (VALUES ('user'), ('artist')) AS sides(side)
