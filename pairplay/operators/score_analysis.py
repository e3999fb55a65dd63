"""Reports on how the scores relate to the match flag and to each other.

Each report makes one pass and pre-aggregates into a small, fixed number of groups before the shuffle.
"""

from pyspark.sql import DataFrame

from pairplay.functions.expressions import named_columns
from pairplay.operators.ingest import SCORE_COUNT
from pairplay.operators.profiling import make_placeholder_pair
from pairplay.operators.scores import ALL_SCORE_INDEXES, score_at, explode_scores

# The sum of a pair's non-null scores, rounded so that summation order cannot affect a threshold comparison.
SCORE_TOTAL = (
    f"round({' + '.join(f'coalesce({score_at(i)}, 0D)' for i in ALL_SCORE_INDEXES)}, 6)"
)


def compute_class_separation(pairs: DataFrame) -> DataFrame:
    """Compute each score's counts and mean for matches and non-matches, and the difference between the means."""
    agg_exprs = {}
    for label, condition in {"matched": "matched", "unmatched": "NOT matched"}.items():
        agg_exprs[f"n_{label}"] = f"count_if({condition} AND score IS NOT NULL)"
        agg_exprs[f"missing_{label}"] = f"count_if({condition} AND score IS NULL)"
        agg_exprs[f"mean_{label}"] = f"avg(IF({condition}, score, NULL))"
    score_stats = (
        explode_scores(pairs, ["matched"])
        .groupBy("score_index")
        .agg(*named_columns(**agg_exprs))
    )
    return score_stats.selectExpr("*", "mean_matched - mean_unmatched AS mean_gap")


def missing_patterns(pairs: DataFrame) -> DataFrame:
    """Count pairs and matches for each missing-value pattern, where ``1`` marks a missing score."""
    null_bitmask = " + ".join(
        f"IF({score_at(i)} IS NULL, {1 << (SCORE_COUNT - 1 - i)}, 0)"
        for i in ALL_SCORE_INDEXES
    )
    patterns = (
        pairs.selectExpr(f"{null_bitmask} AS bits", "matched")
        .groupBy("bits")
        .agg(*named_columns(n_pairs="count(*)", n_matched="count_if(matched)"))
    )
    # Nine scores give at most 512 patterns, so collect_list is safe here and avoids a second pass for the total.
    return (
        patterns.agg(
            *named_columns(patterns="collect_list(struct(*))", all_pairs="sum(n_pairs)")
        )
        .selectExpr("inline(patterns)", "all_pairs")
        .selectExpr(
            f"lpad(bin(bits), {SCORE_COUNT}, '0') AS missing_pattern",
            "n_pairs",
            "n_matched",
            "n_pairs / all_pairs AS share",
        )
    )


def compute_histograms(pairs: DataFrame, bins: int = 10) -> DataFrame:
    """Count each score in equal-width bins from 0 to 1. Bin -1 holds values below 0, bin ``bins`` those above 1."""
    if bins < 1:
        raise ValueError(f"bins must be positive, not {bins}")
    bin_expr = f"""
        CASE WHEN score < 0 THEN -1
             WHEN score > 1 THEN {bins}
             WHEN score = 1 THEN {bins - 1}
             ELSE int(score * {bins}) END"""
    return (
        explode_scores(pairs, ["matched"])
        .filter("score IS NOT NULL")
        .selectExpr("score_index", f"{bin_expr} AS bin_no", "matched")
        .groupBy("score_index", "bin_no")
        .agg(
            *named_columns(
                n_matched="count_if(matched)", n_unmatched="count_if(NOT matched)"
            )
        )
    )


def compute_correlations(pairs: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both scores are non-null; null if either is constant."""
    both_vary = "min(a) < max(a) AND min(b) < max(b)"
    return (
        pairs.select("scores")
        .union(make_placeholder_pair(pairs))
        .selectExpr("scores", "posexplode_outer(scores) AS (index_a, a)")
        .selectExpr("index_a", "a", "posexplode_outer(scores) AS (index_b, b)")
        .filter("index_a < index_b")
        .selectExpr(
            "index_a",
            "index_b",
            "IF(b IS NULL, NULL, a) AS a",
            "IF(a IS NULL, NULL, b) AS b",
        )
        .groupBy("index_a", "index_b")
        .agg(
            *named_columns(
                n_both="count(a)",
                correlation=f"IF({both_vary}, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), NULL)",
            )
        )
    )


def threshold_sweep(pairs: DataFrame, steps_per_unit: int = 2) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each threshold from 0 to 9.

    A pair is a predicted match if its non-null scores sum to at least the threshold. Pairs are
    pre-aggregated by the highest threshold they meet, so only a few rows are compared with every threshold.
    """
    if steps_per_unit < 1:
        raise ValueError(f"steps_per_unit must be positive, not {steps_per_unit}")
    last_step = SCORE_COUNT * steps_per_unit
    highest_step_expr = (
        f"floor(greatest(-1D, least({SCORE_TOTAL} * {steps_per_unit}, {last_step}D)))"
    )
    step_counts = (
        pairs.selectExpr(f"{highest_step_expr} AS reached", "matched")
        .groupBy("reached")
        .agg(
            *named_columns(matches="count_if(matched)", others="count_if(NOT matched)")
        )
    )
    zero_counts = pairs.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "0L", "0L", "0L"
    )
    return (
        step_counts.union(zero_counts)
        .selectExpr("*", f"explode(sequence(0, {last_step})) AS step")
        .groupBy("step")
        .agg(
            *named_columns(
                tp="sum(IF(reached >= step, matches, 0))",
                fp="sum(IF(reached >= step, others, 0))",
                fn="sum(IF(reached < step, matches, 0))",
                tn="sum(IF(reached < step, others, 0))",
            )
        )
        .selectExpr(
            f"step / {steps_per_unit}D AS threshold",
            "tp",
            "fp",
            "fn",
            "tn",
            "try_divide(tp, tp + fp) AS match_precision",
            "try_divide(tp, tp + fn) AS match_recall",
        )
    )


def find_best_threshold(pairs: DataFrame) -> float:
    """Return the sweep threshold with the highest F1 score, breaking ties by the higher threshold."""
    f1 = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)"
    return (
        threshold_sweep(pairs)
        .selectExpr(f"max(struct({f1}, threshold)).threshold")
        .first()[0]
    )
