"""Cluster users into segments with similar listening preferences."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pairplay.errors import NotConvergedWarning
from pairplay.functions import vectors
from pairplay.functions.expressions import named_columns
from pairplay.operators.recommend import normalize_factors
from pairplay.sources.scratch import stage

# Centroids lie within the unit ball; once none moves by more than this, almost no users are reassigned.
_CONVERGENCE_TOLERANCE = 0.003
_MOST_ITERATIONS = 50


def cluster_users(user_factors: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Run k-means on normalized factors and return each user's ``segment`` and ``distance`` to its centroid."""
    normalized = stage(normalize_factors(user_factors))
    rank, has_distinct_points = normalized.selectExpr(
        "max(size(features))", "min(features) < max(features)"
    ).first()
    if not has_distinct_points:
        # Spark's k-means fails with fewer than two distinct points.
        return normalized.selectExpr("user_id", "0 AS segment", "0D AS distance")
    points = normalized.withColumn("point", array_to_vector("features"))
    kmeans = KMeans(
        featuresCol="point", predictionCol="segment", k=n_segments, seed=seed
    )
    model = (
        kmeans.setTol(_CONVERGENCE_TOLERANCE).setMaxIter(_MOST_ITERATIONS).fit(points)
    )
    if model.summary.numIter >= _MOST_ITERATIONS:
        warnings.warn(
            f"the segments had not settled before iteration {_MOST_ITERATIONS}",
            NotConvergedWarning,
        )
    assignments = model.transform(points)
    # The model's centroids predate the final assignment, so recompute them (one row per segment).
    mean_exprs = ", ".join(f"avg(features[{i}])" for i in range(rank))
    centroids = assignments.groupBy("segment").agg(
        *named_columns(centre=f"array({mean_exprs})")
    )
    distance_expr = vectors.l2_norm(
        "zip_with(features, centre, (own, mean) -> own - mean)"
    )
    return assignments.join(broadcast(centroids), "segment").selectExpr(
        "user_id", "segment", f"{distance_expr} AS distance"
    )
