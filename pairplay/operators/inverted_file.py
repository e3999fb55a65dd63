"""Approximate maximum inner product search with an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Items are clustered into cells. Each query probes cells in descending order of estimated score until it
reaches a candidate budget, and scores only those candidates. The budget is the smallest that achieves
the target recall against exact search on a pilot sample of the queries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairplay.functions import matrices
from pairplay.functions.matrices import RankingConfig
from pairplay.operators.cells import (
    PROBE_PLAN_SCHEMA,
    assign_cells,
    slice_batches,
    build_probe_plans,
    search_cells,
)
from pairplay.operators.factors import Factors, repartition_queries
from pairplay.operators.search import LIST_SCHEMA, VectorSearch, merge_top_k
from pairplay.session import create_small_df
from pairplay.sources.scratch import stage

_PILOT_SAMPLE_SIZE = 512
_SAMPLES_PER_CELL = 32

# In any direction, a cell's top-scoring item is about this many standard deviations above its centroid.
_SPREAD_MULTIPLIER = 2.0


class Index(NamedTuple):
    """Per-cell statistics: centroid, standard deviation along a single direction, and item count."""

    centres: np.ndarray
    spreads: np.ndarray
    sizes: np.ndarray

    def seen_before(self, queries: np.ndarray) -> np.ndarray:
        """For each query and cell, count the items in the cells that precede it in the query's probe order."""
        estimated_scores = (
            queries @ self.centres.T
            + np.linalg.norm(queries, axis=1, keepdims=True)
            * _SPREAD_MULTIPLIER
            * self.spreads
        )
        probe_order = np.argsort(-estimated_scores, axis=1)
        sizes = self.sizes[probe_order]
        offsets = np.empty(probe_order.shape, np.int64)
        np.put_along_axis(offsets, probe_order, sizes.cumsum(axis=1) - sizes, axis=1)
        return offsets

    def visits(self, queries: np.ndarray, budget: int) -> np.ndarray:
        """Return a boolean mask of the cells that each query probes."""
        return (self.seen_before(queries) < budget) & (self.sizes > 0)


class InvertedFile:
    """IVF index over a catalogue of n items (an id and ``features``), clustered into about ``2 * sqrt(n)`` cells."""

    def __init__(self, items: DataFrame, seed: int):
        self._item_key = items.columns[0]
        self._seed = seed
        self._items = Factors.measure(items.toDF("item", "features"))
        if not self._items.count:
            return
        n_cells = math.ceil(2 * math.sqrt(self._items.count))
        sample = self._items.sample(_SAMPLES_PER_CELL * n_cells, seed).for_broadcast()[
            1
        ]
        centroids = matrices.k_means(sample, n_cells, seed)
        self._residents = assign_cells(
            self._items.table, items.sparkSession.sparkContext.broadcast(centroids)
        )

        assignments = matrices.nearest_centroids(sample, centroids)
        squared_error_sums = np.bincount(
            assignments,
            ((sample - centroids[assignments]) ** 2).mean(axis=1),
            len(centroids),
        )
        sizes = np.zeros(len(centroids), np.int64)
        for cell, size in self._residents.groupBy("cell").count().collect():
            sizes[cell] = size
        self.index = Index(
            centroids,
            np.sqrt(
                squared_error_sums
                / np.bincount(assignments, minlength=len(centroids)).clip(1)
            ),
            sizes,
        )

    def budget(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many candidates each query must score to reach the target mean ``recall`` at ``k``."""
        nonzero_queries = queries.toDF("query", "features").filter(
            "exists(features, x -> x != 0)"
        )
        ids, vectors = (
            Factors.measure(nonzero_queries)
            .sample(_PILOT_SAMPLE_SIZE, self._seed)
            .for_broadcast()
        )
        pilot_queries = queries.sparkSession.createDataFrame(
            pa.table({"query": ids, "features": matrices.to_list_array(vectors)})
        )
        exact_top_k = VectorSearch(self._items.table).top(pilot_queries, k)
        top_k_cells = (
            exact_top_k.join(self._residents, "item").select("query", "cell").toArrow()
        )
        min_budgets = (
            self.index.seen_before(vectors)[
                np.searchsorted(ids, top_k_cells["query"]),
                top_k_cells["cell"].to_numpy(),
            ]
            + 1
        )
        return max(
            (
                int(np.quantile(min_budgets, recall, method="higher"))
                if len(min_budgets)
                else 0
            ),
            k,
        )

    def top(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return each query's top ``k`` items from its probed cells, in the same format as ``VectorSearch.top``."""
        if not 0 <= recall <= 1:
            raise ValueError(f"recall must be between 0 and 1, not {recall}")
        if self._items.count:
            search = (
                self._search_in_place
                if self._items.fits_broadcast
                else self._search_by_visits
            )
            results = search(
                queries.toDF("query", "features"),
                self.budget(queries, k, recall),
                RankingConfig(k),
            )
        else:
            results = create_small_df(queries.sparkSession, [], LIST_SCHEMA)
        return results.toDF(queries.columns[0], "place", self._item_key, "score")

    def _search_in_place(
        self, queries: DataFrame, budget: int, ranking: RankingConfig
    ) -> DataFrame:
        """Broadcast the cells and search them within each query partition."""
        index, rank = self.index, self._items.rank
        sorted_items = self._residents.toArrow().sort_by(
            [("cell", "ascending"), ("item", "ascending")]
        )
        cell_data = (
            sorted_items["item"].to_numpy(),
            matrices.to_matrix(sorted_items["features"], rank),
            index.sizes,
        )
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(cell_data)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, len(index.sizes)):
                ids = batch["query"].to_numpy()
                vectors = matrices.to_matrix(batch["features"], rank)
                yield matrices.top_k_in_cells(
                    *broadcast_cells.value,
                    ids,
                    vectors,
                    index.visits(vectors, budget),
                    ranking.count,
                )

        return repartition_queries(queries, self._items).mapInArrow(
            search_partition, LIST_SCHEMA
        )

    def _search_by_visits(
        self, queries: DataFrame, budget: int, ranking: RankingConfig
    ) -> DataFrame:
        """Shuffle each query to the cells it probes and merge the per-cell results."""
        index, rank = self.index, self._items.rank

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, len(index.sizes)):
                probe_mask = index.visits(
                    matrices.to_matrix(batch["features"], rank), budget
                )
                yield build_probe_plans(batch, np.full(len(batch), -np.inf), probe_mask)

        probe_plans = stage(queries.mapInArrow(plan_probes, PROBE_PLAN_SCHEMA))
        return merge_top_k(
            search_cells(probe_plans, self._residents, rank, ranking), ranking
        )
