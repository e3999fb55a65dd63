"""Supervised and unsupervised match classification of record pairs from their similarity scores.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969). Each score is binned into an
agreement level, with a separate level for missing values. A level's weight is the log ratio of its
frequency among matches to its frequency among non-matches, and a pair's weights are added to the prior
to give its log odds. Training only needs counts, so fitting and scoring each take one pass over the pairs.
"""

from __future__ import annotations

import json
import warnings
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pairplay.errors import NotConvergedWarning
from pairplay.functions.expressions import named_columns
from pairplay.operators.ingest import SCORE_COUNT
from pairplay.operators.scores import ALL_SCORE_INDEXES, score_at
from pairplay.session import create_small_df
from pairplay.sources.scratch import stage

# Levels 0 to 9 are equal-width similarity bins, level 10 is full agreement and level 11 is a missing score.
_N_BINS = 10
_N_LEVELS = _N_BINS + 2

# Pseudo-count per class, spread by pooled level frequency, so that unseen levels have non-zero probability.
_SMOOTHING = 5.0

# Unsupervised training stops once every weight changes by less than this.
_CONVERGENCE_TOLERANCE = 0.05
_MOST_ITERATIONS = 50


class _Weights(NamedTuple):
    """Model parameters: the prior log odds and an additive weight per score and level."""

    prior: float
    by_level: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray) -> _Weights:
        """Fit a model to counts indexed by class (non-matches first), score and level."""
        pooled = counts.sum(axis=0) + 1
        smoothed = counts + _SMOOTHING * pooled / pooled.sum(axis=-1, keepdims=True)
        non_match_probs, match_probs = smoothed / smoothed.sum(axis=-1, keepdims=True)
        n_non_matches, n_matches = counts[:, 0].sum(axis=-1) + 0.5
        return cls(
            np.log(n_matches / n_non_matches), np.log(match_probs / non_match_probs)
        )


def cross_validated_probabilities(pairs: DataFrame, folds: int = 5) -> DataFrame:
    """Predict each pair's match ``probability`` with a model trained only on labels outside the pair's ``fold``.

    Folds are assigned from the sum of the ids, so all versions of a record pair share a fold.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    pairs = _with_levels(pairs, folds)
    counts = _count_levels(pairs, folds)
    models = [
        _Weights.fit(np.delete(counts, fold, axis=0).sum(axis=0))
        for fold in range(folds)
    ]
    return _predict(pairs, models).select(
        "pos", "fold", "matched", "probability", "predicted"
    )


def level_weights(pairs: DataFrame) -> DataFrame:
    """Fit a model on all pairs and return the match count, non-match count and ``weight`` of each observed level."""
    non_matches, matches = counts = _count_levels(_with_levels(pairs))[0]
    weights = _Weights.fit(counts).by_level
    observed_indexes = map(tuple, np.argwhere(non_matches + matches).tolist())
    rows = [
        (*index, int(matches[index]), int(non_matches[index]), weights[index])
        for index in observed_indexes
    ]
    schema = "score_index INT, level INT, n_matched BIGINT, n_unmatched BIGINT, weight DOUBLE"
    return create_small_df(pairs.sparkSession, rows, schema)


def unsupervised_probabilities(pairs: DataFrame) -> DataFrame:
    """Predict each pair's match ``probability`` without labels, using expectation maximisation (EM).

    Pairs that fully agree on most scores are the initial matches. EM then alternates between fitting the
    model and re-estimating match probabilities. Pairs are pre-aggregated by agreement pattern, so each
    iteration scans that small table instead of all pairs. Emits ``NotConvergedWarning`` if the weights
    do not converge.
    """
    pairs = _with_levels(pairs)
    patterns = stage(
        pairs.groupBy("fold", "levels").agg(*named_columns(n_pairs="count(*)"))
    ).persist()
    initial_match_expr = (
        f"size(filter(levels, level -> level = {_N_BINS})) > {SCORE_COUNT / 2}"
    )
    model = _Weights.fit(
        _count_levels(
            patterns, size="n_pairs", match_share=f"int({initial_match_expr})"
        )[0]
    )
    try:
        for _ in range(_MOST_ITERATIONS):
            counts = _count_levels(
                patterns, size="n_pairs", match_share=_probability_expr([model])
            )
            prev_model, model = model, _Weights.fit(counts[0])
            if (
                max_delta := np.abs(model.by_level - prev_model.by_level).max()
            ) < _CONVERGENCE_TOLERANCE:
                break
        else:
            warnings.warn(
                f"a weight still moved by {max_delta:.3g} in the last iteration",
                NotConvergedWarning,
            )
    finally:
        patterns.unpersist()
    return _predict(pairs, [model]).select("pos", "matched", "probability", "predicted")


def _with_levels(pairs: DataFrame, folds: int = 1) -> DataFrame:
    def build_level_expr(score_expr: str) -> str:
        # Referencing the score twice would duplicate its generated parsing code and exceed the JVM's compilation limit.
        return f"int(greatest(coalesce(width_bucket({score_expr}, 0, 1, {_N_BINS}), {_N_LEVELS}) - 1, 0))"

    level_exprs = ", ".join(
        build_level_expr(score_at(index)) for index in ALL_SCORE_INDEXES
    )
    return pairs.selectExpr(
        "*", f"int(pmod(id1 + id2, {folds})) AS fold", f"array({level_exprs}) AS levels"
    )


def _count_levels(
    df: DataFrame, folds: int = 1, size: str = "1", match_share: str = "int(matched)"
) -> np.ndarray:
    """Count pairs by fold, class, score and level. The result has a fixed shape regardless of input size.

    Each row represents ``size`` pairs, of which the fraction ``match_share`` are matches; both are SQL expressions.
    """
    level_counts = (
        df.selectExpr(
            "fold",
            f"{size} AS n",
            f"{match_share} AS share",
            "posexplode_outer(levels) AS (i, level)",
        )
        .groupBy("fold", "i", "level")
        .agg(*named_columns(others="sum(n * (1 - share))", matches="sum(n * share)"))
    )
    counts = np.zeros((folds, 2, SCORE_COUNT, _N_LEVELS))
    for fold, score_index, level, non_matches, matches in level_counts.collect():
        counts[fold, :, score_index, level] = non_matches, matches
    return counts


def _predict(df: DataFrame, models: list[_Weights]) -> DataFrame:
    """Add ``probability`` and ``predicted`` columns using the model for each row's fold."""
    return df.selectExpr(
        "*",
        f"{_probability_expr(models)} AS probability",
        "probability >= 0.5 AS predicted",
    )


def _probability_expr(models: list[_Weights]) -> str:
    """Build the SQL expression for a row's match probability. Weights are inlined as literals to avoid a join."""
    priors = (
        f"from_json('{json.dumps([model.prior for model in models])}', 'array<double>')"
    )
    weights = f"from_json('{json.dumps([model.by_level.tolist() for model in models])}', 'array<array<array<double>>>')"
    score_weights = (
        f"zip_with(levels, {weights}[fold], (level, by_level) -> by_level[level])"
    )
    return f"1 / (1 + exp(-aggregate({score_weights}, {priors}[fold], (so_far, weight) -> so_far + weight)))"
