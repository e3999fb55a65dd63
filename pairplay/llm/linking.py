"""Link matching members within groups without enumerating all pairs or loading a large group into one task.

Each task builds a spanning forest by comparing visited members only with unvisited ones. It therefore
emits fewer edges than it has members and never compares two members that are already connected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from pairplay.functions.expressions import named_columns
from pairplay.llm.batches import Batches, run_boundaries
from pairplay.operators.clusters import linked_records
from pairplay.skew import skew_join
from pairplay.sources.scratch import stage

# Takes a row index and an array of candidate row indices, and indicates which candidates match the row.
MatchFunction = Callable[[int, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.RecordBatch], MatchFunction]

# Groups are split into blocks of about this many bytes or members, whichever limit is reached first.
BLOCK_BYTES = 8 << 20
BLOCK_MEMBERS = 4096

# Approximate number of members replicated to every block of a split group to connect its blocks.
_ANCHORS = 8

_ROWS_PER_BATCH = 512


def find_spanning_edges(
    members: DataFrame, contents: DataFrame, matcher: MatcherFactory
) -> DataFrame:
    """Return edges ``id1, id2`` that form the same connected components as all matching pairs within groups.

    ``members`` has columns ``group``, ``id`` and ``n_bytes``. ``contents`` has ``id`` and the columns that
    ``matcher`` reads. Both inputs are read more than once.

    The first pass links each block's members to each other and to the group's anchors. This fully resolves
    single-block groups and connects most of a large duplicate group at linear cost. The second pass compares
    only members outside the largest component against the other blocks, two blocks per task.
    """
    members = members.withColumn(
        "load", expr(f"greatest(n_bytes / {BLOCK_BYTES}, 1 / {BLOCK_MEMBERS})")
    )
    sizes = members.groupBy("group").agg(
        *named_columns(
            n_members="count(*)", n_blocks="least(ceil(sum(load)), count(*))"
        )
    )
    split_groups = stage(sizes.filter("n_blocks > 1"))
    if split_groups.isEmpty():
        return _link_within_tiles(
            members.selectExpr("id", "id AS label", "array(group) AS tiles"),
            contents,
            matcher,
        )

    blocks_sql = f"""CASE WHEN n_blocks IS NULL THEN array(0L)
                      WHEN pmod(xxhash64(id, group), n_members) < {_ANCHORS} THEN sequence(0, n_blocks - 1)
                      ELSE array(pmod(xxhash64(id), n_blocks)) END"""
    tile_assignments = skew_join(members, split_groups, "group", "left").selectExpr(
        "id",
        "id AS label",
        f"transform({blocks_sql}, block -> xxhash64(group, block)) AS tiles",
    )
    edges = _link_within_tiles(tile_assignments, contents, matcher)

    labels = linked_records(edges).selectExpr("record_id AS id", "cluster_id")
    labelled_members = skew_join(members, split_groups, "group", "left_semi").join(
        labels, "id", "left"
    )
    labelled_members = stage(
        labelled_members.selectExpr(
            "group", "id", "load", "coalesce(cluster_id, id) AS label"
        )
    )
    return edges.union(
        _link_within_tiles(_assign_remaining_tiles(labelled_members), contents, matcher)
    )


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each member outside its group's largest component (by load) with all other members."""
    components = members.groupBy("group", "label").agg(
        *named_columns(load="sum(least(load, 1))")
    )
    group_stats = components.groupBy("group").agg(
        *named_columns(
            n_labels="count(*)",
            bulk="max(struct(load, label)).label",
            outer_blocks="ceil(sum(load) - max(load))",
            bulk_blocks="ceil(max(load))",
        )
    )
    block_sql = "IF(label = bulk, outer_blocks + pmod(xxhash64(id), bulk_blocks), pmod(xxhash64(id), outer_blocks))"
    other_blocks_sql = (
        "sequence(0, outer_blocks + IF(label = bulk, 0, bulk_blocks) - 1)"
    )
    tiles_sql = f"transform({other_blocks_sql}, other -> xxhash64(group, least(block, other), greatest(block, other)))"
    members_with_stats = skew_join(
        members, stage(group_stats.filter("n_labels > 1")), "group"
    )
    return members_with_stats.withColumn("block", expr(block_sql)).selectExpr(
        "id", "label", f"{tiles_sql} AS tiles"
    )


def _link_within_tiles(
    tile_assignments: DataFrame, contents: DataFrame, matcher: MatcherFactory
) -> DataFrame:
    """Shuffle members to their ``tiles`` and find edges in each. Members sharing a ``label`` are already connected."""

    def find_edges(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            matches, ids, labels = (
                matcher(batch),
                batch["id"].to_numpy(),
                batch["label"].to_numpy(),
            )
            tiles = run_boundaries(batch["tile"].to_numpy())
            pairs = [
                pair
                for start, stop in tiles
                for pair in _spanning_pairs(np.arange(start, stop), labels, matches)
            ]
            endpoints = ids[np.array(pairs, np.int64).reshape(-1, 2)]
            yield pa.record_batch(
                {"id1": endpoints.min(axis=1), "id2": endpoints.max(axis=1)}
            )

    rows = (
        tile_assignments.join(contents, "id")
        .withColumn("tile", explode("tiles"))
        .drop("tiles")
    )
    edges = (
        rows.repartition("tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(find_edges, "id1 BIGINT, id2 BIGINT")
    )
    return stage(edges.distinct())


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Regroup batches sorted by tile into small batches without splitting any tile."""
    buffer: list[pa.RecordBatch] = []
    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(_ROWS_PER_BATCH)
    ):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (buffer and buffer[0]["tile"][0].as_py() != tiles[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _spanning_pairs(
    unvisited: np.ndarray, labels: np.ndarray, matches: MatchFunction
) -> Iterator[tuple[int, int]]:
    while len(unvisited) > 1:
        is_connected = labels[unvisited] == labels[unvisited[0]]
        frontier = unvisited[is_connected].tolist()
        unvisited = unvisited[~is_connected]
        while frontier and len(unvisited):
            row = frontier.pop()
            neighbours = unvisited[matches(row, unvisited)]
            yield from ((row, neighbour) for neighbour in neighbours.tolist())
            if len(neighbours) == len(unvisited):
                return
            if len(neighbours):
                is_connected = np.isin(labels[unvisited], labels[neighbours])
                frontier += unvisited[is_connected].tolist()
                unvisited = unvisited[~is_connected]
