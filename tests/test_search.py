"""Tests for exact top-k search and candidate pruning on catalogues too large to broadcast."""

import numpy as np
import pytest

from pairplay import limits
from pairplay.operators import cells, search
from pairplay.operators.neighbours import find_nearest_neighbours
from pairplay.operators.search import PackedExclusions, TiledSearch, VectorSearch
from pairplay.session import create_small_df
from tests.checks import assert_same_rows
from tests.stops import stop_at


def table(spark, id_col, vectors):
    return create_small_df(
        spark, enumerate(vectors.tolist()), f"{id_col} BIGINT, features ARRAY<DOUBLE>"
    )


def brute_force_search(queries, items, k, excluded_pairs=()):
    expected = []
    for query, scores in enumerate(queries @ items.T):
        ranked_items = np.argsort(-scores.round(9), kind="stable").tolist()
        candidates = [
            item for item in ranked_items if (query, item) not in excluded_pairs
        ]
        expected += [
            (query, rank, item, float(scores[item]))
            for rank, item in enumerate(candidates[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("method", "packed"),
    [(VectorSearch, False), (VectorSearch, True), (TiledSearch, False)],
)
def test_top_k_matches_brute_force_across_all_bands(
    spark, at_scale, monkeypatch, method, packed
):
    rng = np.random.default_rng(3)
    items = rng.integers(0, 3, (120, 10)) * 2.0 ** rng.integers(-6, 1, (120, 1))
    items[::3], items[50::9] = items[1], 0
    queries = rng.integers(-2, 3, (20, 10)) / 2
    queries[:2], queries[2] = 0, -1
    # Exclude almost every item for query 0, so tie-breaking must look well beyond the highest-norm items.
    excluded_pairs = {(0, item) for item in range(115)} | set(
        map(tuple, np.argwhere(rng.random((20, 120)) < 0.2).tolist())
    )

    exclusions = create_small_df(
        spark, sorted(excluded_pairs) * 2, "user_id BIGINT, artist_id BIGINT"
    )
    if packed:
        monkeypatch.setattr(limits, "BROADCAST_ROWS", 1000)
        exclusions = PackedExclusions.of(exclusions, "user_id", "artist_id")
    result_df = method(table(spark, "artist_id", items)).top(
        table(spark, "user_id", queries), 3, exclusions
    )
    assert_same_rows(result_df, brute_force_search(queries, items, 3, excluded_pairs))


def test_prunes_low_norm_items_when_high_norm_items_resolve_all_queries(
    spark, at_scale
):
    items = np.outer(np.arange(1, 101), np.ones(10))
    queries = np.outer([0, 1, 2], np.ones(10))
    with stop_at(search, "map_tiles"):
        result_df = VectorSearch(table(spark, "artist_id", items)).top(
            table(spark, "user_id", queries), 3
        )
    assert_same_rows(result_df, brute_force_search(queries, items, 3))


@pytest.mark.parametrize("rank", [1, 2, 3, 10])
def test_nearest_neighbours_are_exact_with_cell_pruning(
    spark, at_scale, monkeypatch, rank
):
    monkeypatch.setattr(limits, "VECTORS_PER_CELL", 25)
    monkeypatch.setattr(limits, "ROWS_PER_GROUP", 100)
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 20_000)
    unit_vectors = np.random.default_rng(rank).normal(size=(900, rank))
    unit_vectors[::3], unit_vectors[1::30] = (
        unit_vectors[0],
        unit_vectors[1] * np.arange(1, 31)[:, None],
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    self_pairs = {(item, item) for item in range(len(unit_vectors))}
    result_df = find_nearest_neighbours(
        table(spark, "artist_id", unit_vectors), 5, decimals=9
    )
    assert_same_rows(
        result_df, brute_force_search(unit_vectors, unit_vectors, 5, self_pairs)
    )


def test_replicates_items_only_in_hot_cells(spark, at_scale):
    queries_df = spark.range(120).selectExpr(
        "id AS query", "array(1D) AS features", "0D AS floor"
    )
    queries_df = queries_df.selectExpr("*", "array(0, int(1 + query % 20)) AS cells")
    items_df = spark.range(66).selectExpr(
        "id AS item", "array(1D) AS features", "int(id % 22) AS cell"
    )
    _, replicated_df = cells.partition_cell_search(queries_df, items_df, rank=10)
    replica_counts = {
        (row.cell, row["count"])
        for row in replicated_df.groupBy("cell", "item").count().collect()
    }
    assert replica_counts == {(0, 10), *((cell, 1) for cell in range(1, 21))}
