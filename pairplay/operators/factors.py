"""Factor tables with size metadata, and helpers for combining two of them by broadcasting or tiling."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from pairplay import limits
from pairplay.functions.expressions import named_columns, uniform
from pairplay.functions.matrices import to_matrix
from pairplay.session import estimate_size_bytes, get_shuffle_partitions

_MIN_SCORES_PER_TASK = 20_000_000
_MAX_TASKS = 20_000

# Above this many items, the search cost far outweighs the cost of shuffling the queries.
_LARGE_CATALOGUE_THRESHOLD = 50_000

# Query tables in this size range take seconds to search, but Spark reads them into only a few partitions.
_REPARTITION_BYTES_RANGE = range(512 << 10, 32 << 20)


def max_vectors_per_task(rank: int) -> int:
    """Return how many vectors of this rank, including their ids, can be broadcast or sent to one task."""
    return limits.BROADCAST_BYTES // (8 * (rank + 1))


@dataclass(frozen=True)
class Factors:
    """A DataFrame with a leading id column and ``features``, plus a measured upper bound on its size."""

    table: DataFrame
    count: int
    rank: int

    @classmethod
    def measure(cls, table: DataFrame) -> Factors:
        count, rank = table.selectExpr(
            "count(*)", "coalesce(max(size(features)), 0)"
        ).first()
        return cls(table, count, rank)

    @property
    def fits_broadcast(self) -> bool:
        return self.count <= max_vectors_per_task(self.rank)

    def for_broadcast(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the ids and vectors, sorted by id. Raise ``ValueError`` if they exceed the broadcast limit."""
        if not self.fits_broadcast:
            raise ValueError(
                f"{self.count} vectors of rank {self.rank} are too many to broadcast"
            )
        rows = self.table.toArrow().sort_by(self.table.columns[0])
        return rows.column(0).to_numpy(), to_matrix(rows["features"], self.rank)

    def sample(self, count: int, seed: int = 0) -> Factors:
        """Sample up to ``count`` vectors by hashing their ids, capped at the broadcast limit."""
        count = min(count, max_vectors_per_task(self.rank))
        id_col = self.table.columns[0]
        sample_key = expr(uniform(seed, id_col))
        # Pre-filter with slight oversampling to avoid sorting the whole table.
        oversampled = self.table.filter(sample_key * self.count < 1.1 * count + 100)
        return Factors(
            oversampled.orderBy(sample_key, id_col).limit(count), count, self.rank
        )

    def gram(self) -> np.ndarray:
        """Collect the result of ``compute_gram_matrix`` into a rank-by-rank array."""
        matrix = np.zeros((self.rank, self.rank))
        for cell, value in compute_gram_matrix(self.table, self.rank).collect():
            matrix.flat[cell] = value
        return matrix


def compute_gram_matrix(table: DataFrame, rank: int) -> DataFrame:
    """Compute the Gram matrix (the sum of all vectors' outer products) as one ``cell, value`` row per entry."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((rank, rank))
        for batch in batches:
            vectors = to_matrix(batch["features"], rank)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_sums = table.select("features").mapInArrow(
        compute_partial_gram, "cell BIGINT, value DOUBLE"
    )
    return partial_sums.groupBy("cell").agg(*named_columns(value="sum(value)"))


def repartition_queries(queries: DataFrame, items: Factors) -> DataFrame:
    """Repartition queries for a broadcast search when size-based partitioning would leave many cores idle."""
    spark = queries.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if items.count > _LARGE_CATALOGUE_THRESHOLD:
        return queries.repartition(max(n_cores, get_shuffle_partitions(spark)), "query")
    return (
        queries.repartition(n_cores, "query")
        if estimate_size_bytes(queries) in _REPARTITION_BYTES_RANGE
        else queries
    )


def map_tiles(
    queries: Factors,
    items: Factors,
    tile_func: Callable[[pa.Table, pa.Table, pa.Table], pa.RecordBatch],
    schema: str,
    links: DataFrame | None = None,
) -> DataFrame:
    """Apply ``tile_func(queries, items, links)`` to every tile of a blocked matrix product.

    Both sides are hash-partitioned, on ``query`` and ``item``, into blocks of bounded size. Only vectors are
    shuffled: each task reduces its scores locally to a few rows per query. Each ``query, item`` link is
    routed to the tile containing both ids, where each query's items are collected into the ``linked`` set.
    """
    n_query_blocks, n_item_blocks = _choose_grid_shape(queries, items)
    # Tile ids are row-major. Replicate each query across its grid row and each item across its grid column.
    row_offset = f"pmod(xxhash64(query), {n_query_blocks}) * {n_item_blocks}"
    col_index = f"pmod(xxhash64(item), {n_item_blocks})"
    n_tiles = n_query_blocks * n_item_blocks
    tiled_inputs = [
        queries.table.selectExpr(
            "*",
            "0 AS role",
            f"explode(sequence({row_offset}, {row_offset} + {n_item_blocks - 1})) AS tile",
        ),
        items.table.selectExpr(
            "*",
            "1 AS role",
            f"explode(sequence({col_index}, {n_tiles - 1}L, {n_item_blocks}L)) AS tile",
        ),
    ]
    if links is not None:
        linked_items = links.groupBy(
            "query", *named_columns(tile=f"{row_offset} + {col_index}")
        ).agg(*named_columns(linked="collect_set(item)"))
        # Pad with empty arrays: Spark is very slow to transfer long runs of null arrays to Python.
        tiled_inputs = [
            df.withColumn("linked", expr("CAST(array() AS ARRAY<BIGINT>)"))
            for df in tiled_inputs
        ]
        tiled_inputs.append(
            linked_items.selectExpr(
                "*", "2 AS role", "CAST(array() AS ARRAY<DOUBLE>) AS features"
            )
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            tile_func(*(tile.filter(pc.equal(tile["role"], role)) for role in range(3)))
        )

    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tiled_inputs,
    )
    return group_round_robin(combined, "tile", n_tiles).applyInArrow(
        process_tile, schema
    )


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by ``group_col`` (ids below ``n_groups``), partitioning round-robin as hashing would leave tasks idle."""
    n_partitions = min(n_groups, _MAX_TASKS)
    with_task_id = df.withColumn("task", expr(f"int({group_col} % {n_partitions})"))
    return with_task_id.repartitionById(n_partitions, "task").groupBy("task", group_col)


def _choose_grid_shape(queries: Factors, items: Factors) -> tuple[int, int]:
    """Return the query and item block counts, splitting the larger side further if cores would be idle."""
    n_query_blocks, n_item_blocks = (
        max(1, math.ceil(factors.count / limits.TILE_SIDE))
        for factors in (queries, items)
    )
    n_cores = queries.table.sparkSession.sparkContext.defaultParallelism
    min_tiles = min(n_cores, queries.count * items.count // _MIN_SCORES_PER_TASK)
    if queries.count >= items.count:
        return max(n_query_blocks, math.ceil(min_tiles / n_item_blocks)), n_item_blocks
    return n_query_blocks, max(n_item_blocks, math.ceil(min_tiles / n_query_blocks))
