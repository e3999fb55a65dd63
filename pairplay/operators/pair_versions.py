"""Detect and deduplicate repeated record pairs, regardless of the order of their ids."""

from pyspark.sql import DataFrame

from pairplay.functions.expressions import named_columns
from pairplay.operators.ranking import top_per_group
from pairplay.operators.scores import ALL_SCORE_INDEXES, score_at
from pairplay.sources.lines import TEXT_FILE

PAIR_KEY = ("least(id1, id2) AS low_id", "greatest(id1, id2) AS high_id")

VERSION_SCHEMA = (
    "low_id BIGINT, high_id BIGINT, file_time TIMESTAMP_NTZ, text_file STRING, pos BIGINT, "
    "scores ARRAY<DOUBLE>, matched BOOLEAN"
)


def find_duplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the record pairs with multiple rows, and whether their scores or match flags conflict.

    Identical rows are pre-aggregated before the first shuffle and distinct score vectors are distributed
    across tasks, so a heavily duplicated pair does not cause skew.
    """
    versions = (
        pairs.selectExpr(
            *PAIR_KEY,
            *(f"{score_at(i)} AS score_{i}" for i in ALL_SCORE_INDEXES),
            "matched",
        )
        .groupBy("low_id", "high_id", *(f"score_{i}" for i in ALL_SCORE_INDEXES))
        .agg(*named_columns(n_rows="count(*)", n_matched="count_if(matched)"))
    )
    return (
        versions.groupBy("low_id", "high_id")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)", n_matched="sum(n_matched)", n_versions="count(*)"
            )
        )
        .filter("n_rows > 1")
        .selectExpr("*", "n_matched NOT IN (0, n_rows) AS flags_differ")
    )


def as_versions(pairs: DataFrame) -> DataFrame:
    """Project pairs to ``VERSION_SCHEMA``. The input must include all source metadata columns."""
    return pairs.selectExpr(
        *PAIR_KEY, "file_time", TEXT_FILE, "pos", "scores", "matched"
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each pair's latest version by ``file_time`` (null is oldest), then ``text_file`` and ``pos``."""
    newest_first = "file_time DESC NULLS LAST, text_file DESC NULLS LAST, pos DESC"
    return top_per_group(versions, "low_id, high_id", newest_first, 1).drop("place")
