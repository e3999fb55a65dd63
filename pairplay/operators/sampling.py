"""Reproducible random sampling.

Each row's random value (the ``luck`` column) is a hash of the seed and its unique ``key``. The same seed
therefore selects the same rows regardless of partitioning or row order, and task retries are deterministic.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from pairplay.functions.expressions import double_literal, uniform
from pairplay.session import create_small_df
from pairplay.skew import skew_join

DEFAULT_SEED = 42
DEFAULT_FRACTION = 0.000001
DEFAULT_COUNT = 10


def bernoulli(
    rows: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "pos",
) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    return rows.filter(f"{uniform(seed, key)} < {double_literal(fraction)}")


def poisson(
    rows: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "pos",
) -> DataFrame:
    """Repeat each row a Poisson-distributed number of times with mean ``fraction``, numbered by ``copy_no``."""
    if not 0 <= fraction < math.inf:
        raise ValueError(f"fraction must be finite and not negative, not {fraction}")
    # With a non-outer explode, Spark would infer a filter that repeats the binary search with the hash in every branch.
    return (
        rows.withColumn("luck", expr(uniform(seed, key)))
        .withColumn("copies", expr(_poisson_quantile("luck", fraction)))
        .selectExpr(
            "*", "posexplode_outer(array_repeat(0, copies)) AS (copy_index, filler)"
        )
        .filter("copy_index IS NOT NULL")
        .selectExpr(
            key,
            "copy_index + 1 AS copy_no",
            *(name for name in rows.columns if name != key),
        )
    )


def _poisson_quantile(probability: str, mean: float) -> str:
    """Build the inverse Poisson CDF as a SQL binary search. The truncated tails are below the hash's resolution."""
    if mean == 0:
        return "0"
    half_width = 9 * math.sqrt(mean) + 16
    values = range(max(0, int(mean - half_width)), int(mean + half_width))
    cdf = list(
        accumulate(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in values
        )
    )

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(values[low])
        mid = (low + high) // 2
        return f"IF({probability} < {double_literal(cdf[mid])}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return build_search_expr(0, len(values) - 1)


def sample_one(
    rows: DataFrame, seed: int = DEFAULT_SEED, key: str = "pos"
) -> Row | None:
    """Sample a single row in one pass, or return ``None`` if the input is empty."""
    return rows.orderBy(expr(uniform(seed, key)), key).first()


def exact(
    rows: DataFrame,
    count: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
    key: str = "pos",
) -> DataFrame:
    """Sample exactly ``count`` rows uniformly without replacement, or return all rows if there are fewer."""
    sample, _ = _take_random_rows(rows, count, seed, key)
    return sample.drop("slot")


def exact_with_replacement(
    rows: DataFrame,
    count: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
    key: str = "pos",
) -> DataFrame:
    """Sample exactly ``count`` rows uniformly with replacement, numbered by ``draw_no``. Empty input yields no rows.

    Each draw picks a random row index (``ticket``). It only matters which draws share an index, because
    distinct indexes can be mapped to the first rows of a random permutation. This avoids numbering or
    shuffling the full table; only about ``count`` rows are numbered and shuffled.
    """
    sample, n_rows = _take_random_rows(rows, count, seed, key)
    random_expr = uniform(seed, "draw_no", "'ticket'")
    draws = (
        rows.sparkSession.range(1, count + 1)
        .toDF("draw_no")
        .selectExpr(
            "draw_no", f"CAST({random_expr} * {n_rows} AS BIGINT) + 1 AS ticket"
        )
    )
    slot_expr = (
        "ticket" if count >= n_rows else "min(draw_no) OVER (PARTITION BY ticket)"
    )
    return skew_join(
        draws.selectExpr("draw_no", f"{slot_expr} AS slot"), sample, "slot"
    ).drop("slot")


def _take_random_rows(
    rows: DataFrame, count: int, seed: int, key: str
) -> tuple[DataFrame, int]:
    """Return the first ``count`` rows of a random permutation, numbered by ``slot``, and the total row count.

    The first pass counts rows in log-scale buckets of their random value. This determines which buckets
    hold the first rows and the offset of each, so the second pass filters to those buckets and numbers
    them in parallel. Each bucket holds at most about a million of the sampled rows.
    """
    if count < 0:
        raise ValueError(f"count must not be negative, not {count}")
    buckets_per_doubling = max(2, count // 1_000_000)
    bucketed = rows.withColumn("luck", expr(uniform(seed, key))).withColumn(
        "band", expr(f"floor(log2(luck) * {buckets_per_doubling})")
    )
    # Safe to collect: the random value has 53 bits, which bounds the number of buckets regardless of table size.
    bucket_sizes = sorted(bucketed.groupBy("band").count().collect())
    offsets = list(accumulate((size for _, size in bucket_sizes), initial=0))
    selected_buckets = [
        (bucket, offset)
        for (bucket, _), offset in zip(bucket_sizes, offsets)
        if offset < count
    ]
    bucket_offsets = create_small_df(
        rows.sparkSession, selected_buckets, "band BIGINT, start BIGINT"
    )
    numbered = bucketed.join(broadcast(bucket_offsets), "band").selectExpr(
        *rows.columns,
        f"start + row_number() OVER (PARTITION BY band ORDER BY luck, {key}) AS slot",
    )
    return numbered.filter(f"slot <= {count}"), offsets[-1]
