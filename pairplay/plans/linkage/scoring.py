"""Prepare scores as features and evaluate how well they predict a match."""

import math

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators import classifier, profiling, score_analysis, scores
from pairplay.plans.lines import read_pairs


def present_scores(spark: SparkSession, source: str, *, index: int = 0) -> DataFrame:
    """Select the non-null values of the score at the zero-based ``index``."""
    return scores.select_non_null_scores(read_pairs(spark, source, "pos"), index)


def fill_missing_scores(
    spark: SparkSession, source: str, *, fill: float = math.nan
) -> DataFrame:
    """Replace missing scores with ``fill`` for tools that do not support nulls, and count the filled values."""
    return scores.fill_missing(read_pairs(spark, source, "pos"), fill)


def standardize_scores(spark: SparkSession, source: str) -> DataFrame:
    """Standardize all scores to zero mean and a common scale, using statistics computed from the same pairs."""
    pairs = read_pairs(spark, source, "pos")
    return scores.standardize(pairs, profiling.profile(pairs))


def score_separation(spark: SparkSession, source: str) -> DataFrame:
    """Measure how well each score separates matches from non-matches."""
    return score_analysis.compute_class_separation(read_pairs(spark, source))


def missing_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Find which scores are missing together and the match rate of each pattern."""
    return score_analysis.missing_patterns(read_pairs(spark, source))


def score_histograms(spark: SparkSession, source: str, *, bins: int = 10) -> DataFrame:
    """Compute each score's histogram for matches and non-matches, with extra bins for out-of-range values."""
    return score_analysis.compute_histograms(read_pairs(spark, source), bins)


def score_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise score correlations over the rows where both scores are non-null."""
    return score_analysis.compute_correlations(read_pairs(spark, source))


def threshold_sweep(
    spark: SparkSession, source: str, *, steps_per_unit: int = 2
) -> DataFrame:
    """Compute precision and recall against the match labels for each threshold on the total score."""
    return score_analysis.threshold_sweep(read_pairs(spark, source), steps_per_unit)


def learn_match_classifier(
    spark: SparkSession, source: str, *, folds: int = 5
) -> DataFrame:
    """Predict each pair's out-of-fold match probability, training only on the other folds' scores and labels."""
    return classifier.cross_validated_probabilities(
        read_pairs(spark, source, "pos"), folds
    )


def match_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return the classifier weights: the contribution of each level of each score to the log odds of a match.

    Levels 0 to 9 are equal-width bins of the range, level 10 is full agreement and level 11 is a missing score.
    """
    return classifier.level_weights(read_pairs(spark, source))


def learn_matches_without_flags(spark: SparkSession, source: str) -> DataFrame:
    """Estimate unsupervised match probabilities from the scores alone, as a cross-check for unreliable labels."""
    return classifier.unsupervised_probabilities(read_pairs(spark, source, "pos"))
