"""Exact top-k maximum inner product search.

The query-item cross join is never materialized: scores exist only inside tasks, as slices of a matrix
product. Queries and items are tables of an id and ``features``; results are ``query id, place, item id,
score`` with ties broken by the smaller item id. ``exclude`` is any table that has both id columns. Its
query-item pairs are skipped and do not count towards the top k.

A score cannot exceed the product of the two norms, and few vectors in a trained model have a large norm. So
items are searched by descending norm, and a query is pruned once no remaining item could enter its
top k (Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015).
"""

import math
from collections.abc import Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pairplay import limits
from pairplay.functions import matrices, vectors
from pairplay.functions.expressions import double_literal, named_columns
from pairplay.functions.matrices import RankingConfig
from pairplay.operators.factors import (
    Factors,
    map_tiles,
    repartition_queries,
    max_vectors_per_task,
)
from pairplay.operators.ranking import top_per_group
from pairplay.skew import skew_join
from pairplay.sources.scratch import stage

LIST_SCHEMA = "query BIGINT, place INT, item BIGINT, score DOUBLE"

_NORM = vectors.l2_norm("features")
_NO_MIN_SCORE = double_literal(-np.inf)
_NO_ITEMS = "CAST(array() AS ARRAY<BIGINT>)"

# With each band, the number of items searched so far grows by this factor.
_GROWTH_FACTOR = 4

# All items tie for a zero query vector. The head includes this many of the smallest ids to resolve such queries early.
_SMALLEST_ID_COUNT = 1000


class _Band(NamedTuple):
    """A bucket of items outside the head, with norms up to ``longest`` and ids greater than ``ids_above``."""

    items: DataFrame
    longest: float
    ids_above: int


class PackedExclusions(NamedTuple):
    """Query-item pairs to exclude, precomputed for reuse across searches of several catalogues.

    ``sets`` maps each ``query`` to an array of its excluded items (``banned``). It is ``None`` unless the
    number of distinct excluded items is within the broadcast limit, which bounds the size of every array.
    """

    rows: DataFrame
    sets: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, query_key: str, item_key: str) -> "PackedExclusions":
        rows = stage(rows.select(query_key, item_key))
        if rows.select(item_key).distinct().count() > limits.BROADCAST_ROWS:
            return cls(rows, None)
        return cls(
            rows,
            stage(
                rows.groupBy(*named_columns(query=query_key)).agg(
                    *named_columns(banned=f"collect_set({item_key})")
                )
            ),
        )


class VectorSearch:
    """A search index over an item catalogue, built once and reused for any number of queries.

    The *head* of the catalogue is broadcast and searched within each query partition. It is the whole
    catalogue if that is within the broadcast limit and ``head_size``, and otherwise the highest-norm vectors
    that fit. The remaining items are split into *bands* of decreasing norm, each searched in tiles for the
    queries that are still unresolved.
    """

    def __init__(self, items: DataFrame, head_size: float = math.inf):
        self._item_key = items.columns[0]
        catalogue = Factors.measure(items.toDF("item", "features"))
        self._head, self._bands = _split_catalogue(
            catalogue, min(max_vectors_per_task(catalogue.rank), head_size)
        )

    def top(
        self,
        queries: DataFrame,
        count: int,
        exclude: DataFrame | PackedExclusions | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return the top ``count`` items for each query. If ``decimals`` is set, rank by rounded scores."""
        if count < 1:
            raise ValueError(f"count must be positive, not {count}")
        query_key = queries.columns[0]
        ranking = RankingConfig(count, decimals)
        queries = queries.toDF("query", "features")
        exclude, exclusion_sets = (
            exclude if isinstance(exclude, PackedExclusions) else (exclude, None)
        )
        if exclude is not None:
            exclude = exclude.selectExpr(
                f"{query_key} AS query", f"{self._item_key} AS item"
            )

        top_k = self._search_head(queries, exclude, exclusion_sets, ranking)
        resolved_results = []
        for band in self._bands:
            top_k = stage(top_k)
            unresolved = stage(_find_unresolved_queries(queries, top_k, band, ranking))
            if unresolved.isEmpty():
                break
            queries = stage(
                queries.select("query", "features").join(unresolved, "query")
            )
            resolved_results.append(top_k.join(queries, "query", "left_anti"))
            candidates = _search_tiles(
                Factors.measure(queries), Factors.measure(band.items), exclude, ranking
            )
            top_k = merge_top_k(
                top_k.join(queries, "query", "left_semi").union(candidates), ranking
            )
        return reduce(DataFrame.union, resolved_results, top_k).toDF(
            query_key, "place", self._item_key, "score"
        )

    @cached_property
    def _shared_head(self) -> Broadcast:
        block = matrices.build_item_block(*self._head.for_broadcast())
        return self._head.table.sparkSession.sparkContext.broadcast(tuple(block))

    def _search_head(
        self,
        queries: DataFrame,
        exclude: DataFrame | None,
        exclusion_sets: DataFrame | None,
        ranking: RankingConfig,
    ) -> DataFrame:
        head_broadcast = self._shared_head
        rank = self._head.rank

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            items = matrices.ItemBlock(*head_broadcast.value)
            for batch in batches:
                if len(items.ids):
                    query_ids = batch["query"].to_numpy()
                    features = matrices.to_matrix(batch["features"], rank)
                    yield matrices.top_k_items(
                        items,
                        query_ids,
                        features,
                        _flatten_sets(batch["banned"]),
                        ranking,
                    )

        return self._with_banned(
            repartition_queries(queries, self._head), exclude, exclusion_sets
        ).mapInArrow(search_batches, LIST_SCHEMA)

    def _with_banned(
        self,
        queries: DataFrame,
        exclude: DataFrame | None,
        exclusion_sets: DataFrame | None,
    ) -> DataFrame:
        """Add each query's excluded head items as ``banned``. The head size limit bounds the broadcast and each set."""
        if exclude is None:
            return queries.selectExpr("*", f"{_NO_ITEMS} AS banned")
        if exclusion_sets is None:
            head_exclusions = exclude.join(
                broadcast(self._head.table.select("item")), "item", "left_semi"
            )
            exclusion_sets = head_exclusions.groupBy("query").agg(
                *named_columns(banned="collect_set(item)")
            )
        with_exclusions = queries.join(exclusion_sets, "query", "left")
        return with_exclusions.selectExpr(
            "query", "features", f"coalesce(banned, {_NO_ITEMS}) AS banned"
        )


class TiledSearch(VectorSearch):
    """A ``VectorSearch`` that also tiles the head, for when there are too few queries to justify a broadcast."""

    def _search_head(
        self,
        queries: DataFrame,
        exclude: DataFrame | None,
        exclusion_sets: DataFrame | None,
        ranking: RankingConfig,
    ) -> DataFrame:
        query_factors = Factors.measure(
            queries.selectExpr("*", f"{_NO_MIN_SCORE} AS floor")
        )
        return merge_top_k(
            _search_tiles(query_factors, self._head, exclude, ranking), ranking
        )


def _split_catalogue(items: Factors, capacity: int) -> tuple[Factors, list[_Band]]:
    """Split the items into the head and bands of decreasing norm.

    The highest-norm items fill 25-75% of ``capacity`` (targeting 50%), and the smallest ids at most another 25%.
    """
    if items.count <= capacity:
        return items, []
    table = items.table
    n_bands = math.ceil(math.log(2 * items.count / capacity, _GROWTH_FACTOR))
    probabilities = ", ".join(
        double_literal(max(0, 1 - capacity / 2 * _GROWTH_FACTOR**band / items.count))
        for band in range(n_bands)
    )
    accuracy = max(10_000, math.ceil(4 * items.count / capacity))
    norm_cutoffs = table.selectExpr(
        f"percentile_approx({_NORM}, array({probabilities}), {accuracy})"
    ).first()[0]
    smallest_ids = (
        table.select("item")
        .orderBy("item")
        .limit(min(_SMALLEST_ID_COUNT, math.ceil(capacity / 4)))
    )
    id_cutoff = smallest_ids.selectExpr("max(item)").first()[0]

    head = table.filter(
        f"{_NORM} > {double_literal(norm_cutoffs[0])} OR item <= {id_cutoff}"
    )
    bands = []
    for upper, lower in zip(norm_cutoffs, [*norm_cutoffs[1:], -1.0]):
        if lower < upper:
            in_band = f"{_NORM} <= {double_literal(upper)} AND {_NORM} > {double_literal(lower)} AND item > {id_cutoff}"
            bands.append(_Band(table.filter(in_band), upper, id_cutoff))
    return Factors(head, capacity, items.rank), bands


def _find_unresolved_queries(
    queries: DataFrame, top_k: DataFrame, band: _Band, ranking: RankingConfig
) -> DataFrame:
    """Return each ``query`` whose top k the band could still change, with the minimum qualifying score as ``floor``.

    Usually few queries remain, so the vectors are dropped before the join to avoid shuffling them.
    """
    upper_bound_expr = f"{_NORM} * {double_literal(band.longest * (1 + 1e-9))} + {double_literal(ranking.tie_width)}"
    kth_results = top_k.filter(f"place = {ranking.count}")
    return (
        queries.selectExpr("query", f"{upper_bound_expr} AS ceiling")
        .join(kth_results, "query", "left")
        .withColumn("floor", expr(f"coalesce(score, {_NO_MIN_SCORE})"))
        .filter(f"ceiling > floor OR (ceiling = floor AND item > {band.ids_above})")
        .select("query", "floor")
    )


def _search_tiles(
    queries: Factors, items: Factors, exclude: DataFrame | None, ranking: RankingConfig
) -> DataFrame:
    """Return each query's top-k items per tile, keeping only those that meet its minimum score (``floor``)."""
    if exclude is not None:
        exclude = skew_join(
            exclude, queries.table.select("query"), "query", "left_semi"
        )
        exclude = skew_join(exclude, items.table.select("item"), "item", "left_semi")
    rank = max(queries.rank, items.rank)

    def search_tile(
        tile_queries: pa.Table, tile_items: pa.Table, tile_exclusions: pa.Table
    ) -> pa.RecordBatch:
        block = matrices.build_item_block(
            tile_items["item"].to_numpy(),
            matrices.to_matrix(tile_items["features"], rank),
        )
        query_ids = tile_queries["query"].to_numpy()
        features = matrices.to_matrix(tile_queries["features"], rank)
        exclusions = matrices.NO_EXCLUSIONS
        if len(tile_exclusions):
            row_indexes, excluded_items = _flatten_sets(
                tile_exclusions["linked"].combine_chunks()
            )
            exclusions = (
                matrices.find_indices(
                    query_ids,
                    tile_exclusions["query"].to_numpy(),
                    np.argsort(query_ids),
                )[row_indexes],
                excluded_items,
            )
        return matrices.top_k_items(
            block,
            query_ids,
            features,
            exclusions,
            ranking,
            tile_queries["floor"].to_numpy(),
        )

    return map_tiles(queries, items, search_tile, LIST_SCHEMA, exclude)


def _flatten_sets(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of parent row indexes and values."""
    return sets.value_parent_indices().to_numpy(), sets.flatten().to_numpy()


def merge_top_k(candidates: DataFrame, ranking: RankingConfig) -> DataFrame:
    """Merge candidates from any number of partial results into one top-k list per query."""
    score_expr = (
        "score" if ranking.decimals is None else f"round(score, {ranking.decimals})"
    )
    return top_per_group(candidates, "query", f"{score_expr} DESC, item", ranking.count)
