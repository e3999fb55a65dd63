"""Connected-component clustering of matched record pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from pairplay import limits
from pairplay.functions.expressions import named_columns
from pairplay.operators.pair_versions import PAIR_KEY
from pairplay.skew import skew_join
from pairplay.sources.scratch import stage, stage_with_cleanup

MEMBER_SCHEMA = "record_id BIGINT, cluster_id BIGINT, cluster_size BIGINT"


def match_clusters(pairs: DataFrame) -> DataFrame:
    """Assign each record in ``pairs`` a ``cluster_id`` (the minimum id in its component) and a ``cluster_size``."""
    pairs = stage(pairs.select("id1", "id2", "matched"))
    records = pairs.selectExpr("stack(2, id1, id2) AS record_id").distinct()
    return records.join(
        linked_records(pairs.filter("matched")), "record_id", "left"
    ).selectExpr(
        "record_id",
        "coalesce(cluster_id, record_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def changed_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``members``, a previous ``match_clusters`` result, given new ``pairs``.

    Existing clusters are contracted to single nodes, so connected components only runs on the new matches.
    """
    pairs = stage(pairs.select("id1", "id2", "matched"))
    batch_records = stage(
        pairs.selectExpr("stack(2, id1, id2) AS record_id")
        .distinct()
        .join(members, "record_id", "left")
        .selectExpr(
            "record_id",
            "coalesce(cluster_id, record_id) AS old_id",
            "coalesce(cluster_size, 1) AS old_size",
            "cluster_id IS NULL AS is_new",
        )
    )
    edges = _contract_edges(
        pairs.filter("matched"), batch_records.select("record_id", "old_id")
    )
    id_mapping = linked_records(stage(edges)).selectExpr(
        "record_id AS old_id", "cluster_id AS new_id"
    )
    grouped_sizes = id_mapping.join(
        batch_records.select("old_id", "old_size").distinct(), "old_id"
    ).groupBy("new_id")
    cluster_updates = stage(
        skew_join(
            id_mapping,
            grouped_sizes.agg(*named_columns(new_size="sum(old_size)")),
            "new_id",
        )
    )

    updated_members = skew_join(
        members.selectExpr("record_id", "cluster_id AS old_id"),
        cluster_updates,
        "old_id",
    )
    new_members = batch_records.filter("is_new").join(cluster_updates, "old_id", "left")
    return updated_members.selectExpr(
        "record_id", "new_id AS cluster_id", "new_size AS cluster_size"
    ).union(
        new_members.selectExpr(
            "record_id", "coalesce(new_id, old_id)", "coalesce(new_size, 1)"
        )
    )


def latest_members(members: DataFrame) -> DataFrame:
    """Return each record's latest assignment. Clusters only merge, so it has the minimum id and maximum size."""
    return members.groupBy("record_id").agg(
        *named_columns(cluster_id="min(cluster_id)", cluster_size="max(cluster_size)")
    )


def compare_clusters(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Evaluate each record's ``predicted`` cluster against ``ground_truth``; both are ``match_clusters`` results.

    ``n_shared`` is the size of the two clusters' intersection. ``cluster_precision`` and ``cluster_recall``
    divide it by the predicted and true cluster sizes, giving the B-cubed metrics (Bagga and Baldwin, 1998).
    """
    joined = predicted.join(
        ground_truth.toDF("record_id", "flagged_id", "flagged_size"), "record_id"
    )
    joined = stage(joined.withColumn("overlap", array("cluster_id", "flagged_id")))
    overlaps = (
        joined.groupBy("overlap")
        .agg(*named_columns(n_shared="count(*)"))
        .filter("n_shared > 1")
    )
    return (
        skew_join(joined, overlaps, "overlap", "left")
        .selectExpr(
            *predicted.columns, "flagged_size", "coalesce(n_shared, 1) AS n_shared"
        )
        .selectExpr(
            "*",
            "n_shared / cluster_size AS cluster_precision",
            "n_shared / flagged_size AS cluster_recall",
        )
    )


def find_contradictions(pairs: DataFrame) -> DataFrame:
    """Return non-matches whose records share a cluster. ``is_direct`` flags pairs that are also labelled a match."""
    pairs = stage(pairs.select("pos", "id1", "id2", "matched"))
    matches = pairs.filter("matched")
    non_matches = pairs.filter("NOT matched")
    clusters = stage(linked_records(matches).select("record_id", "cluster_id"))
    for id_col in ("id1", "id2"):
        non_matches = skew_join(
            non_matches, clusters.toDF(id_col, f"cluster_of_{id_col}"), id_col, "left"
        )

    join_key_expr = "concat(least(id1, id2), ' ', greatest(id1, id2)) AS both_ids"
    non_matches = non_matches.filter(
        "id1 = id2 OR cluster_of_id1 = cluster_of_id2"
    ).selectExpr("*", join_key_expr)
    direct_matches = matches.selectExpr(join_key_expr, "true AS is_direct").distinct()
    return skew_join(
        non_matches, direct_matches, "both_ids", "left", costly=True
    ).selectExpr(
        "pos",
        "id1",
        "id2",
        "coalesce(cluster_of_id1, id1) AS cluster_id",
        "is_direct IS NOT NULL AS is_direct",
    )


def compute_cluster_cohesion(pairs: DataFrame) -> DataFrame:
    """Compute edge density and hub metrics for each cluster with more than one record.

    ``density`` is the fraction of possible edges that exist. ``hub_id`` is the highest-degree record, with
    ties broken by smallest id, and ``hub_share`` is the fraction of the cluster's edges incident to it.
    """
    edges = stage(
        pairs.filter("matched AND id1 != id2")
        .selectExpr(*PAIR_KEY)
        .distinct()
        .toDF("id1", "id2")
    )
    degrees = (
        edges.selectExpr("stack(2, id1, id2) AS record_id")
        .groupBy("record_id")
        .agg(*named_columns(degree="count(*)"))
    )
    return (
        linked_records(edges)
        .join(degrees, "record_id")
        .groupBy("cluster_id")
        .agg(
            *named_columns(
                cluster_size="count(*)",
                n_links="sum(degree) DIV 2",
                density="sum(degree) / count(*) / (count(*) - 1)",
                hub_id="min(struct(-degree, record_id)).record_id",
                hub_share="2 * max(degree) / sum(degree)",
            )
        )
    )


def linked_records(matches: DataFrame) -> DataFrame:
    """Return ``record_id, cluster_id, cluster_size`` for each record with an ``id1, id2`` edge to another record.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node merges into the lowest-hash node among itself and its neighbours. This
    removes a roughly constant fraction of nodes per level regardless of topology, so a chain of a
    billion records takes a few dozen levels. Labels are then propagated back through the levels.
    """
    return stage_with_cleanup(
        matches.sparkSession,
        lambda: _find_connected_components(
            matches.select("id1", "id2").filter("id1 != id2")
        ),
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    levels: list[DataFrame] = []
    while not levels or edges.count() > limits.LINKS_PER_TASK:
        levels.append(stage(_choose_representatives(edges, len(levels))))
        edges = stage(_contract_edges(edges, levels[-1]))

    # coalesce(1) is safe: the loop only exits once the remaining edges fit in a single task.
    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, "node BIGINT, label BIGINT"
    )
    for level in reversed(levels):
        labels = skew_join(
            level, labels.toDF("representative", "label"), "representative", "left"
        ).selectExpr("node", "coalesce(label, representative) AS label")

    labels = stage(labels)
    clusters = labels.groupBy("label").agg(
        *named_columns(cluster_id="min(node)", cluster_size="count(*)")
    )
    return skew_join(labels, clusters, "label").selectExpr(
        "node AS record_id", "cluster_id", "cluster_size"
    )


def _choose_representatives(edges: DataFrame, level: int) -> DataFrame:
    """Pick each node's representative. Partial aggregation avoids collecting a high-degree node's neighbours."""
    min_hash_endpoint = f"IF(xxhash64({level}, id1) < xxhash64({level}, id2), id1, id2)"
    return (
        edges.selectExpr(
            "stack(2, id1, id2) AS node", f"{min_hash_endpoint} AS candidate"
        )
        .groupBy("node")
        .agg(
            *named_columns(
                representative=f"min_by(candidate, xxhash64({level}, candidate))"
            )
        )
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for id_col in ("id1", "id2"):
        edges = skew_join(edges, representatives.toDF(id_col, f"new_{id_col}"), id_col)
    return (
        edges.filter("new_id1 != new_id2")
        .selectExpr(
            "least(new_id1, new_id2) AS id1", "greatest(new_id1, new_id2) AS id2"
        )
        .distinct()
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label a small graph's components with union-find, attaching each edge's larger root to the smaller."""
    edges = [
        np.stack([batch["id1"].to_numpy(), batch["id2"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})
