"""Exact k-nearest-neighbour search over unit vectors.

``VectorSearch`` cannot prune when all norms are equal, so large tables are partitioned by direction instead
(Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012). Each
vector is assigned to the Voronoi *cell* of its nearest *pivot*. Probing the nearest few cells gives an upper
bound on the distance to its true neighbours, and a second pass probes only the cells within that bound. The
choice of pivots affects performance, never the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pairplay import limits
from pairplay.functions import matrices
from pairplay.functions.expressions import double_literal
from pairplay.functions.matrices import RankingConfig
from pairplay.operators.cells import (
    PROBE_PLAN_SCHEMA,
    assign_cells,
    slice_batches,
    build_probe_plans,
    search_cells,
)
from pairplay.operators.factors import Factors
from pairplay.operators.search import VectorSearch, merge_top_k
from pairplay.sources.scratch import stage

_INITIAL_PROBES = 3
_SAMPLES_PER_PIVOT = 32

# Angles near 0 are computed from cosines near 1, which loses half the significant digits.
_ANGLE_TOLERANCE = 1e-6


def find_nearest_neighbours(
    unit_vectors: DataFrame, count: int, decimals: int
) -> DataFrame:
    """Return each vector's ``count`` nearest neighbours, excluding itself, as ``query, place, item, score``.

    Neighbours are ranked by cosine similarity rounded to ``decimals``.
    """
    if count < 1:
        raise ValueError(f"count must be positive, not {count}")
    items = Factors.measure(unit_vectors.toDF("item", "features"))
    # Request one extra neighbour to allow for the self-match.
    if items.count <= limits.TILE_SIDE:
        candidates = VectorSearch(items.table).top(
            unit_vectors.toDF("query", "features"), count + 1, decimals=decimals
        )
    else:
        candidates = _search_by_cell(items, RankingConfig(count + 1, decimals))
    return merge_top_k(
        candidates.filter("query != item"), RankingConfig(count, decimals)
    )


def _search_by_cell(items: Factors, ranking: RankingConfig) -> DataFrame:
    """Return each vector's top-k items in the nearest cells, plus candidates from other cells that may outrank them."""
    rank = items.rank
    n_pivots = math.ceil(items.count / limits.VECTORS_PER_CELL)
    sample = items.sample(_SAMPLES_PER_PIVOT * n_pivots).for_broadcast()[1]
    # Centroids are not unit vectors, so use the sampled vector nearest to each one as the pivot.
    pivot_vectors = sample[
        matrices.nearest_centroids(matrices.k_means(sample, n_pivots), sample)
    ]
    pivots = items.table.sparkSession.sparkContext.broadcast(
        np.unique(pivot_vectors, axis=0)
    )
    cell_items = assign_cells(items.table, pivots)
    radii = _compute_cell_radii(cell_items, pivots)

    def plan_initial_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(radii)):
            cosines = matrices.to_matrix(batch["features"], rank) @ pivots.value.T
            probe_mask = np.zeros(cosines.shape, bool)
            n_probes = min(_INITIAL_PROBES, len(radii))
            np.put_along_axis(
                probe_mask,
                np.argpartition(cosines, -n_probes, axis=1)[:, -n_probes:],
                True,
                axis=1,
            )
            yield build_probe_plans(batch, np.full(len(batch), -np.inf), probe_mask)

    def plan_remaining_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(radii)):
            vectors = matrices.to_matrix(batch["features"], rank)
            min_scores = batch["floor"].to_numpy()
            probe_mask = _find_candidate_cells(
                vectors, min_scores - ranking.tie_width, pivots.value, radii
            )
            probe_mask[
                batch["cells"].value_parent_indices(), batch["cells"].flatten()
            ] = False
            yield build_probe_plans(batch, min_scores, probe_mask)

    queries = cell_items.selectExpr("item AS query", "features")
    initial_probes = stage(queries.mapInArrow(plan_initial_probes, PROBE_PLAN_SCHEMA))
    initial_top_k = stage(
        merge_top_k(search_cells(initial_probes, cell_items, rank, ranking), ranking)
    )
    bounds = initial_probes.join(
        initial_top_k.filter(f"place = {ranking.count}"), "query", "left"
    )
    bounds = bounds.selectExpr(
        "query",
        "features",
        f"coalesce(score, {double_literal(-np.inf)}) AS floor",
        "cells",
    )
    remaining_probes = stage(
        bounds.mapInArrow(plan_remaining_probes, PROBE_PLAN_SCHEMA)
    )
    return initial_top_k.union(
        search_cells(remaining_probes, cell_items, rank, ranking)
    )


def _compute_cell_radii(cell_items: DataFrame, pivots: Broadcast) -> np.ndarray:
    """Return the maximum angle between each cell's pivot and the vectors assigned to it."""

    def compute_pivot_angles(features: pa.Array, cell_ids: pa.Array) -> pa.Array:
        row_pivots = pivots.value[cell_ids.to_numpy()]
        return pa.array(
            np.arccos(
                (matrices.to_matrix(features, row_pivots.shape[1]) * row_pivots)
                .sum(axis=1)
                .clip(-1, 1)
            )
        )

    radii = np.zeros(len(pivots.value))
    angles = cell_items.select(
        "cell",
        arrow_udf(compute_pivot_angles, "double")("features", "cell").alias("angle"),
    )
    for cell, radius in angles.groupBy("cell").max("angle").collect():
        radii[cell] = radius
    return radii


def _find_candidate_cells(
    vectors: np.ndarray, min_scores: np.ndarray, pivots: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a mask of the cells that may contain an item whose cosine meets each vector's minimum score.

    The minimum score implies a maximum angle. Both the cell's spherical cap (its radius around its pivot)
    and its boundary with the vector's own cell must lie within that angle. The boundary is the hyperplane
    halfway between the two pivots, and the distance to it is the sine of the angle.
    """
    cosines = vectors @ pivots.T
    max_angles = np.arccos(min_scores.clip(-1, 1))[:, None] + _ANGLE_TOLERANCE
    pivot_distances = (
        np.sqrt((2 - 2 * pivots[cosines.argmax(axis=1)] @ pivots.T).clip(0))
        + _ANGLE_TOLERANCE
    )
    near_boundary = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= np.sin(np.minimum(max_angles, np.pi / 2)) * pivot_distances
    )
    return near_boundary & (np.arccos(cosines.clip(-1, 1)) <= radii + max_angles)
