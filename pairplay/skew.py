"""Utilities for joining and grouping on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr

from pairplay import limits
from pairplay.session import (
    estimate_size_bytes,
    get_shuffle_partitions,
    create_small_df,
)
from pairplay.sources.scratch import stage


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    costly: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size on a possibly skewed key (inner, left, semi or anti).

    If either side is within the session's broadcast threshold, no task can get large, so a plain join
    is used. Otherwise hot keys are detected from a sample of ``df`` and only those are salted: their rows
    are spread across tasks and their lookup rows are replicated for each salt. Sampling affects only
    partitioning, never the result. Set ``costly`` to materialize ``df`` rather than compute it twice.
    ``tasks`` overrides the session's partition count for a shuffle join.
    """
    columns = df.columns + [
        name for name in lookup_df.columns if name != key and how in ("inner", "left")
    ]
    if _is_broadcastable(lookup_df) or _is_broadcastable(df):
        return df.join(lookup_df, key, how).select(columns)
    df = stage(df) if costly else df

    def shuffle_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *join_keys)
            right = right.repartition(tasks, *join_keys)
        return left.join(right, list(join_keys), how).select(columns)

    hot_keys = find_hot_keys(df, key, tasks)
    if hot_keys is None:
        return shuffle_join(df, lookup_df, key)

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = input_df.join(
            broadcast(hot_keys), expr(f"{key} <=> hot_key"), "left"
        )
        return with_salt_counts.selectExpr(*input_df.columns, f"{salt_expr} AS salt")

    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted_df = add_salt(df, "spark_partition_id() % coalesce(salts, 1)")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(salts, 1) - 1))"
    )
    return shuffle_join(salted_df, replicated_lookup_df, key, "salt")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within ``limits.BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(df) if row_count <= limits.BROADCAST_ROWS else df


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def find_hot_keys(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame | None:
    """Return ``hot_key, salts`` for keys (including null) estimated to exceed half a shuffle partition, or None.

    There are at most two such keys per partition, which bounds the data collected and broadcast.
    """
    spark = df.sparkSession
    max_salts = 2 * (num_partitions or get_shuffle_partitions(spark))
    key_counts = (
        df.select(key).sample(limits.SKEW_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    num_salts = ceil(
        max_salts * col("count") / key_counts.selectExpr("sum(count)").scalar()
    )
    hot_keys = (
        key_counts.select(key, num_salts.alias("salts")).filter("salts > 1").collect()
    )
    return (
        create_small_df(
            spark,
            hot_keys,
            f"hot_key {df.schema[key].dataType.simpleString()}, salts INT",
        )
        if hot_keys
        else None
    )


def split_large_groups(
    df: DataFrame,
    key: str,
    member_col: str,
    group_sizes: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Add a ``part`` column that hashes each group of distinct members into buckets of bounded size.

    Only oversized groups are split; ``part`` is null for the rest. ``group_sizes`` can supply row counts
    per key, which are otherwise computed here. ``limit`` overrides ``limits.ROWS_PER_GROUP``.
    """
    limit = limit or limits.ROWS_PER_GROUP
    group_sizes = df.groupBy(key).count() if group_sizes is None else group_sizes
    large_groups = stage(
        group_sizes.toDF(key, "group_size").filter(f"group_size > {limit}")
    )
    bucket_expr = f"pmod(xxhash64({member_col}), ceil(group_size / {limit}))"
    return skew_join(df, large_groups, key, "left").selectExpr(
        *df.columns, f"{bucket_expr} AS part"
    )
