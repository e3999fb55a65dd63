"""Top-k selection over a table or per group, with the 1-based rank in ``place``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def top_per_group(
    df: DataFrame, partition_by: str, order_by: str, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, sorted by the SQL clause ``order_by``.

    Spark applies the limit before and after the shuffle, so each task emits at most ``count`` rows per
    group, regardless of group size.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return df.withColumn("place", row_number).filter(f"place <= {int(count)}")


def top_rows(df: DataFrame, sort_keys: Sequence[str], count: int) -> DataFrame:
    """Return the ``count`` rows with the smallest ``sort_keys`` without a full sort. Intended for small reports."""
    top_k = df.orderBy(*map(expr, sort_keys)).limit(max(count, 0))
    sorted_rows_expr = f"sort_array(collect_list(struct({', '.join(sort_keys)}, struct(*) AS item))).item"
    return (
        top_k.selectExpr(f"{sorted_rows_expr} AS items")
        .selectExpr("posexplode(items) AS (i, item)")
        .selectExpr("i + 1 AS place", "item.*")
    )
