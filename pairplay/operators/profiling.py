"""Null-aware score statistics that can be stored per partition and merged later."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pairplay.errors import ReconciliationError
from pairplay.functions.expressions import double_literal, named_columns
from pairplay.operators.scores import ALL_SCORE_INDEXES, explode_scores

STATS_SCHEMA = (
    "n_present BIGINT, n_missing BIGINT, mean DOUBLE, stdev DOUBLE, "
    "total DOUBLE, sum_squares DOUBLE, min_score DOUBLE, max_score DOUBLE"
)

# One-line summaries of a score's statistics. The detailed format adds the sum of squares and the missing count.
_SUMMARY_FORMAT = "(count: %d, mean: %f, stdev: %f, max: %f, min: %f)"
_DETAILED_SUMMARY_FORMAT = "stats: %s sum(x^2): %s NaN: %d"


def profile(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute statistics for every score in one pass, grouped by the ``by`` columns. Supports streaming input.

    ``stdev`` is the population standard deviation. An all-null score has sums of 0 and a null mean,
    standard deviation, minimum and maximum.
    """
    return _aggregate_score_stats(explode_scores(pairs, by), by)


def _aggregate_score_stats(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scores.groupBy(*by, "score_index").agg(
        *named_columns(
            n_present="count(score)",
            n_missing="count(*) - count(score)",
            mean="try_divide(sum(score), count(score))",
            # Force 0 for a constant score: rounding error leaves a tiny variance that is unsafe to divide by.
            stdev="IF(min(score) = max(score), 0D, stddev_pop(score))",
            total="coalesce(sum(score), 0D)",
            sum_squares="coalesce(sum(score * score), 0D)",
            min_score="min(score)",
            max_score="max(score)",
        )
    )


def summarize(
    pairs: DataFrame, indexes: Sequence[int] = ALL_SCORE_INDEXES, detailed: bool = False
) -> DataFrame:
    """Return one row per selected score with its statistics and a text summary, even for empty input."""
    scores = explode_scores(pairs, indexes=indexes).union(
        explode_scores(make_placeholder_pair(pairs), indexes=indexes)
    )
    stat_columns = ["n_present", "mean", "stdev", "max_score", "min_score"]
    summary = f"format_string('{_SUMMARY_FORMAT}', {', '.join(stat_columns)})"
    if detailed:
        # Exclude the placeholder pair from the missing count.
        summary = f"format_string('{_DETAILED_SUMMARY_FORMAT}', {summary}, sum_squares, n_missing - 1)"
    return _aggregate_score_stats(scores).selectExpr(
        "score_index", *stat_columns, f"IF(n_present > 0, {summary}, NULL) AS summary"
    )


def make_placeholder_pair(pairs: DataFrame) -> DataFrame:
    """Create a pair with all-null scores, which guarantees a row per score without affecting non-null statistics."""
    null_scores = f"array_repeat(CAST(NULL AS DOUBLE), {len(ALL_SCORE_INDEXES)})"
    return pairs.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        f"{null_scores} AS scores"
    )


def merge(profiles: DataFrame) -> DataFrame:
    """Merge stored profiles of disjoint partitions into an overall profile, adding ``n_parts``.

    The variance is pooled around the overall mean; deriving it from the sum of squares would cause
    catastrophic cancellation when the standard deviation is small relative to the mean.
    """
    # One row per score, so it is safe to broadcast.
    means = profiles.groupBy("score_index").agg(
        *named_columns(overall_mean="try_divide(sum(total), sum(n_present))")
    )
    sum_sq_deviations = "sum(n_present * (pow(stdev, 2) + pow(mean - overall_mean, 2)))"
    return (
        profiles.join(broadcast(means), "score_index")
        .groupBy("score_index")
        .agg(
            *named_columns(
                n_present="sum(n_present)",
                n_missing="sum(n_missing)",
                mean="max(overall_mean)",
                stdev=f"IF(min(min_score) = max(max_score), 0D, sqrt(try_divide({sum_sq_deviations}, sum(n_present))))",
                total="sum(total)",
                sum_squares="sum(sum_squares)",
                min_score="min(min_score)",
                max_score="max(max_score)",
                n_parts="count(*)",
            )
        )
    )


def validate_profile_counts(overall_profile: DataFrame, n_pairs: int) -> None:
    """Raise ``ReconciliationError`` unless every score's present and missing counts add up to ``n_pairs``."""
    counts_by_score = dict(
        overall_profile.selectExpr("score_index", "n_present + n_missing").collect()
    )
    for index in ALL_SCORE_INDEXES:
        if counts_by_score.get(index, 0) != n_pairs:
            raise ReconciliationError(
                f"score {index} accounts for {counts_by_score.get(index, 0)} of {n_pairs} pairs"
            )


def compute_drift(file_profiles: DataFrame) -> DataFrame:
    """Compare each file's null rates and means with those across all files, using their stored profiles."""
    # One row per score, so it is safe to broadcast.
    overall_profile = merge(file_profiles).selectExpr(
        "score_index",
        "n_missing / (n_present + n_missing) AS overall_missing_share",
        "mean AS overall_mean",
        "stdev AS overall_stdev",
    )
    return file_profiles.join(broadcast(overall_profile), "score_index").selectExpr(
        "file_name",
        "score_index",
        "n_present + n_missing AS n_pairs",
        "n_missing / (n_present + n_missing) AS missing_share",
        "overall_missing_share",
        "try_divide(mean - overall_mean, overall_stdev) AS mean_shift",
    )


def estimate_quantiles(
    pairs: DataFrame, percents: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Estimate each score's percentiles from mergeable sketches, with relative rank error up to ``1 / accuracy``."""
    if not percents or not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie between 0 and 100, not {percents}")
    probabilities = ", ".join(double_literal(percent / 100) for percent in percents)
    return (
        explode_scores(pairs)
        .filter("score IS NOT NULL")
        .groupBy("score_index")
        .agg(
            *named_columns(
                n_present="count(*)",
                estimates=f"percentile_approx(score, array({probabilities}), {accuracy})",
            )
        )
        .selectExpr(
            "score_index", "n_present", "posexplode(estimates) AS (i, estimate)"
        )
        .selectExpr(
            "score_index",
            f"array({', '.join(map(str, percents))})[i] AS pct",
            "n_present",
            "estimate",
        )
    )


def estimate_means(sample: DataFrame) -> DataFrame:
    """Compute each score's counts, mean and standard error of the mean from a random sample of pairs."""
    return (
        explode_scores(sample)
        .groupBy("score_index")
        .agg(
            *named_columns(
                n_present="count(score)",
                n_missing="count(*) - count(score)",
                mean="avg(score)",
                std_error="try_divide(stddev_samp(score), sqrt(count(score)))",
            )
        )
    )
