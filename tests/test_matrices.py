"""The matrix operations run inside tasks match brute-force reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pairplay.functions import matrices


@st.composite
def searches(draw):
    """Generate queries, items, ids and an exclusion mask, with varied norms and many duplicate and zero vectors."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    rank = draw(st.sampled_from([1, 3, 10]))
    is_quantized = draw(st.booleans())

    def make_vectors(count):
        vectors = (
            rng.integers(-2, 3, (count, rank)) / 4
            if is_quantized
            else rng.normal(size=(count, rank))
        )
        vectors *= 2.0 ** rng.integers(-3, 3, (count, 1))
        vectors[rng.random(count) < 0.3] = vectors[:1]
        vectors[rng.random(count) < 0.1] = 0
        return vectors

    queries = make_vectors(draw(st.sampled_from([0, 1, 40, 300])))
    items = make_vectors(draw(st.sampled_from([0, 1, 9, 600, 2500])))
    excluded = rng.random((len(queries), len(items))) < rng.choice(
        [0, 0.01, 0.5, 0.999], (len(queries), 1)
    )
    return queries, items, rng.permutation(len(items)) - 5, excluded


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(searches(), st.sampled_from([1, 10, 700]), st.sampled_from([None, 1]))
def test_top_k_items_matches_full_sort(search, k, decimals):
    queries, items, ids, excluded = search
    expected = []
    for query, vector in enumerate(queries):
        scores = sum((vector * items).T, np.zeros(len(items)))
        order = np.lexsort(
            (ids, -(scores if decimals is None else scores.round(decimals)))
        )
        top_k = order[~excluded[query, order]][:k]
        expected += [
            (query, position, ids[item], scores[item])
            for position, item in enumerate(top_k, 1)
        ]

    rows, columns = np.nonzero(excluded)
    block = matrices.build_item_block(ids, items)
    ranking = matrices.RankingConfig(k, decimals)
    actual = matrices.top_k_items(
        block, np.arange(len(queries)), queries, (rows, ids[columns]), ranking
    )
    assert list(zip(*actual.to_pydict().values())) == expected


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(searches(), st.sampled_from([1, 10]))
def test_top_k_in_cells_matches_search_excluding_unprobed_cells(search, k):
    queries, items, ids, _ = search
    sizes = np.bincount(np.arange(len(items)) % 7, minlength=7)
    probe_mask = (np.random.default_rng(0).random((len(queries), 7)) < 0.6) & (
        sizes > 0
    )
    rows, columns = np.nonzero(~np.repeat(probe_mask, sizes, axis=1))
    block = matrices.build_item_block(ids, items)
    query_ids = np.arange(len(queries))
    expected = matrices.top_k_items(
        block, query_ids, queries, (rows, ids[columns]), matrices.RankingConfig(k)
    )
    assert (
        matrices.top_k_in_cells(ids, items, sizes, query_ids, queries, probe_mask, k)
        == expected
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(searches())
def test_count_lower_scores_matches_pairwise_comparison(search):
    queries, items, _, _ = search
    scores = queries @ items.T
    intervals = [
        [(score - 1e-9, score + 1e-9) for score in row[: query % 9]]
        for query, row in enumerate(scores)
    ]
    expected = [
        sum((row < low).sum() + (row <= high).sum() for low, high in bounds) / 2
        for row, bounds in zip(scores, intervals)
    ]
    arrow_type = pa.list_(pa.struct({"low": pa.float64(), "high": pa.float64()}))
    assert (
        matrices.count_lower_scores(
            queries, items, pa.array(intervals, arrow_type)
        ).tolist()
        == expected
    )


def test_unregularized_singular_system_returns_minimum_norm_solution():
    equations = np.array([[[1.0, 1.0, 2.0], [1.0, 1.0, 2.0]]])
    assert np.allclose(
        matrices.solve_equations(equations, np.zeros((2, 2)), np.zeros(1)), [[1, 1]]
    )
