"""Inverted file (IVF) vector search: items are partitioned into cells, and each query probes a subset of cells."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pairplay.functions import matrices
from pairplay.functions.expressions import named_columns
from pairplay.functions.matrices import NO_EXCLUSIONS, RankingConfig
from pairplay.operators.factors import max_vectors_per_task
from pairplay.operators.search import LIST_SCHEMA
from pairplay.skew import skew_join, split_large_groups
from pairplay.sources.scratch import stage

# ``floor`` is the minimum score an item needs to be a candidate for the query.
PROBE_PLAN_SCHEMA = (
    "query BIGINT, features ARRAY<DOUBLE>, floor DOUBLE, cells ARRAY<INT>"
)


def assign_cells(items: DataFrame, centroids: Broadcast) -> DataFrame:
    """Add ``cell``, the index of the nearest centroid, to ``item, features`` rows and stage the result."""

    def find_nearest_centroids(features: pa.Array) -> pa.Array:
        return pa.array(
            matrices.nearest_centroids(
                matrices.to_matrix(features, centroids.value.shape[1]), centroids.value
            )
        )

    return stage(
        items.withColumn("cell", arrow_udf(find_nearest_centroids, "int")("features"))
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the size of each slice's rows-by-cells matrix."""
    rows_per_slice = max(1, matrices.MAX_BATCH_ELEMENTS // n_cells)
    return (
        batch.slice(start, rows_per_slice)
        for batch in batches
        for start in range(0, len(batch), rows_per_slice)
    )


def build_probe_plans(
    queries: pa.RecordBatch, min_scores: np.ndarray, probe_mask: np.ndarray
) -> pa.RecordBatch:
    """Build ``PROBE_PLAN_SCHEMA`` rows from a mask of the cells that each query probes."""
    offsets = np.r_[0, np.cumsum(probe_mask.sum(axis=1))].astype(np.int32)
    cells = pa.ListArray.from_arrays(
        offsets, np.nonzero(probe_mask)[1].astype(np.int32)
    )
    return (
        queries.select(["query", "features"])
        .append_column("floor", pa.array(min_scores))
        .append_column("cells", cells)
    )


def search_cells(
    probe_plans: DataFrame, items: DataFrame, rank: int, ranking: RankingConfig
) -> DataFrame:
    """Return each query's top items in every cell it probes. Both input DataFrames are read more than once."""

    def search_group(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        item_block = matrices.build_item_block(
            item_table["item"].to_numpy(),
            matrices.to_matrix(item_table["features"], rank),
        )
        query_ids = query_table["query"].to_numpy()
        query_vectors = matrices.to_matrix(query_table["features"], rank)
        return pa.table(
            matrices.top_k_items(
                item_block,
                query_ids,
                query_vectors,
                NO_EXCLUSIONS,
                ranking,
                query_table["floor"].to_numpy(),
            )
        )

    query_groups, item_groups = (
        df.groupBy("cell", "part", "lane")
        for df in partition_cell_search(probe_plans, items, rank)
    )
    return query_groups.cogroup(item_groups).applyInArrow(search_group, LIST_SCHEMA)


def partition_cell_search(
    probe_plans: DataFrame, items: DataFrame, rank: int
) -> tuple[DataFrame, DataFrame]:
    """Return queries and items keyed for cogrouping by ``cell``, item shard (``part``) and query bucket (``lane``).

    Each cell's bucket count depends on its own query count, so items are replicated only in heavily probed cells.
    """
    probes = probe_plans.selectExpr(
        "query", "features", "floor", "explode(cells) AS cell"
    )
    bucket_counts = stage(
        probes.groupBy("cell").agg(
            *named_columns(n_lanes=f"ceil(count(*) / {max_vectors_per_task(rank)})")
        )
    )
    sharded_items = skew_join(
        split_large_groups(items, "cell", "item").fillna(0, "part"),
        bucket_counts,
        "cell",
    )
    shard_probes = skew_join(
        probes,
        stage(sharded_items.select("cell", "part", "n_lanes").distinct()),
        "cell",
    )
    return (
        shard_probes.selectExpr(
            "* EXCEPT (n_lanes)", "pmod(xxhash64(query), n_lanes) AS lane"
        ),
        sharded_items.selectExpr(
            "* EXCEPT (n_lanes)", "explode(sequence(0L, n_lanes - 1)) AS lane"
        ),
    )
