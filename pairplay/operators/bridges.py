"""Find bridges (edges whose removal splits a cluster) without hop-by-hop traversal or collecting whole clusters.

Each edge gets a random label, and each record gets the XOR of its incident edge labels. Over any set of
records, internal edge labels cancel, leaving only those of edges that cross the cut. When labels are
propagated up a spanning tree to its root, a tree edge therefore carries exactly its own label if and only
if no other edge leaves the subtree below it (see Pritchard and Thurimella, "Fast computation of small
cuts via cycle space sampling", 2011). The false positive probability is 2^-64 per edge.

The spanning tree is built by contracting nodes into their neighbours level by level. The flows through
each level's edges are then derived from the level above.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pairplay import limits
from pairplay.functions.expressions import named_columns
from pairplay.operators.clusters import linked_records
from pairplay.operators.pair_versions import PAIR_KEY
from pairplay.session import run_concurrently
from pairplay.skew import skew_join
from pairplay.sources.scratch import stage, stage_with_cleanup

_EDGE_COLUMNS = ["low_id", "high_id"]
_EDGE_LABEL = "xxhash64(low_id, high_id)"

# ``size`` is the number of records flowing from an edge's low end to its high end; negative means the reverse.
_FLOW_COLUMNS = [*_EDGE_COLUMNS, "size", "label"]
_FLOW_AGGREGATIONS = {"size": "sum(size)", "label": "bit_xor(label)"}


class _ContractionLevel(NamedTuple):
    """One contraction round: nodes (``size``, ``label``), edges (``low_end``, ``high_end``) and the chosen merges."""

    nodes: DataFrame
    links: DataFrame
    hooks: DataFrame


def find_bridges(pairs: DataFrame) -> DataFrame:
    """Return ``low_id, high_id, cluster_id`` for each bridge, with the record count on each side."""
    spark = pairs.sparkSession

    def compute_bridges() -> DataFrame:
        edges = stage(
            pairs.filter("matched AND id1 != id2").selectExpr(*PAIR_KEY).distinct()
        )
        flows, members = run_concurrently(
            spark,
            [
                lambda: _compute_flows(edges),
                lambda: linked_records(edges.toDF("id1", "id2")),
            ],
        )
        bridges = skew_join(
            flows.filter(f"label = {_EDGE_LABEL}"),
            members.withColumnRenamed("record_id", "low_id"),
            "low_id",
        )
        size_exprs = [
            "pmod(size, cluster_size) AS low_size",
            "pmod(-size, cluster_size) AS high_size",
        ]
        return bridges.selectExpr(*_EDGE_COLUMNS, "cluster_id", *size_exprs)

    return stage_with_cleanup(spark, compute_bridges)


def _compute_flows(edges: DataFrame) -> DataFrame:
    """Compute the record count and XOR label on each spanning forest edge when all records flow to their root."""
    endpoints = edges.selectExpr(
        "stack(2, low_id, high_id) AS node", f"{_EDGE_LABEL} AS label"
    )
    nodes = endpoints.groupBy("node").agg(
        *named_columns(size="1L", label="bit_xor(label)")
    )
    edges = edges.selectExpr("*", "low_id AS low_end", "high_id AS high_end")
    levels: list[_ContractionLevel] = []
    while not levels or edges.count() > limits.LINKS_PER_TASK:
        levels.append(
            _ContractionLevel(nodes, edges, stage(_choose_hooks(edges, len(levels))))
        )
        nodes, edges = _contract_graph(levels[-1])

    # The loop condition guarantees that the remaining edges fit in a single task.
    for end in ("low", "high"):
        edges = edges.join(
            nodes.toDF(f"{end}_end", f"{end}_size", f"{end}_label"), f"{end}_end"
        )
    flows = stage(
        edges.repartition(1).mapInArrow(
            _compute_local_flows, ", ".join(f"{c} BIGINT" for c in _FLOW_COLUMNS)
        )
    )
    for level in reversed(levels):
        flows = flows.union(stage(_hook_flows(level, flows)))
    return flows


def _choose_hooks(edges: DataFrame, level: int) -> DataFrame:
    """Choose random-mate merges: flip a coin per node and hook each tails node to a heads neighbour, if any."""
    return (
        edges.selectExpr(
            "*",
            *(
                f"xxhash64({level}, {end}_end) < 0 AS is_{end}"
                for end in ("low", "high")
            ),
        )
        .filter("is_low != is_high")
        .groupBy(*named_columns(node="IF(is_low, low_end, high_end)"))
        .agg(
            *named_columns(
                hook="min(struct(low_id, high_id, is_low, IF(is_low, high_end, low_end) AS head))"
            )
        )
        .select("node", "hook.*")
    )


def _contract_graph(level: _ContractionLevel) -> list[DataFrame]:
    """Return the contracted nodes and edges, dropping self-loops and deduplicating parallel edges."""
    merge_targets, edges = level.hooks.select("node", "head"), level.links
    nodes = (
        level.nodes.join(merge_targets, "node", "left")
        .groupBy(*named_columns(node="coalesce(head, node)"))
        .agg(*named_columns(**_FLOW_AGGREGATIONS))
    )
    for end, other_end in (("low_end", "high_end"), ("high_end", "low_end")):
        joined = skew_join(edges, merge_targets.toDF(end, "head"), end, "left")
        edges = joined.selectExpr(
            *_EDGE_COLUMNS, other_end, f"coalesce(head, {end}) AS {end}"
        )
    edges = (
        edges.filter("low_end != high_end")
        .groupBy(
            *named_columns(
                one="least(low_end, high_end)", other="greatest(low_end, high_end)"
            )
        )
        .agg(*named_columns(link="min(struct(low_id, high_id, low_end, high_end))"))
        .select("link.*")
    )
    return run_concurrently(
        nodes.sparkSession, [lambda: stage(nodes), lambda: stage(edges)]
    )


def _hook_flows(level: _ContractionLevel, flows: DataFrame) -> DataFrame:
    """Compute each hook edge's flow from its node's own size and label plus the inflow from higher-level edges."""
    endpoint_flows_expr = "stack(2, high_end, size, low_end, -size) AS (node, size)"
    inflows = flows.join(level.links, _EDGE_COLUMNS).selectExpr(
        endpoint_flows_expr, "label"
    )
    totals = (
        inflows.union(level.nodes)
        .groupBy("node")
        .agg(*named_columns(**_FLOW_AGGREGATIONS))
    )
    return level.hooks.join(totals, "node").selectExpr(
        *_EDGE_COLUMNS, "IF(is_low, size, -size) AS size", "label"
    )


def _compute_local_flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a BFS spanning forest of a small graph and aggregate subtree sizes and labels bottom-up."""
    neighbours = defaultdict(list)
    sizes = {}
    labels = {}
    for edge in (edge for batch in batches for edge in batch.to_pylist()):
        for end, other_end, sign in (("low", "high", -1), ("high", "low", 1)):
            node = edge[f"{end}_end"]
            sizes[node], labels[node] = edge[f"{end}_size"], edge[f"{end}_label"]
            neighbours[node].append(
                (edge[f"{other_end}_end"], edge["low_id"], edge["high_id"], sign)
            )

    visited, flows = set(), []
    for root in sorted(neighbours):
        queue = [] if root in visited else [root]
        tree_edges = []
        visited.add(root)
        for parent in queue:
            for child, *edge in sorted(neighbours[parent]):
                if child not in visited:
                    visited.add(child)
                    queue.append(child)
                    tree_edges.append((parent, child, *edge))
        for parent, child, low_id, high_id, sign in reversed(tree_edges):
            sizes[parent] += sizes[child]
            labels[parent] ^= labels[child]
            flows.append((low_id, high_id, sign * sizes[child], labels[child]))
    if flows:
        yield pa.record_batch(list(zip(*flows)), _FLOW_COLUMNS)
