"""Select, impute and standardize the scores of parsed pairs. Missing scores are null array elements."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pairplay.functions.expressions import double_literal
from pairplay.operators.ingest import SCORE_COUNT

ALL_SCORE_INDEXES = tuple(range(SCORE_COUNT))


def score_at(index: int) -> str:
    """Return the SQL expression for the score at a zero-based index."""
    if index not in ALL_SCORE_INDEXES:
        raise ValueError(
            f"a score index must be between 0 and {SCORE_COUNT - 1}, not {index}"
        )
    return f"scores[{int(index)}]"


def explode_scores(
    pairs: DataFrame,
    keep: Sequence[str] = (),
    indexes: Sequence[int] = ALL_SCORE_INDEXES,
) -> DataFrame:
    """Unpivot to one row per pair and selected index, with the ``keep`` columns followed by ``score_index, score``."""
    if not indexes:
        raise ValueError("choose at least one score index")
    # Projecting the selected scores first lets the optimizer skip parsing the others.
    score_exprs = {index: f"{score_at(index)} AS score_{index}" for index in indexes}
    stack_args = ", ".join(f"{index}, score_{index}" for index in score_exprs)
    projected = pairs.selectExpr(*keep, *score_exprs.values())
    return projected.selectExpr(
        *keep, f"stack({len(score_exprs)}, {stack_args}) AS (score_index, score)"
    )


def select_non_null_scores(pairs: DataFrame, index: int) -> DataFrame:
    """Return the pairs with a non-null score at ``index``, replacing the score array with that ``score``."""
    scores = explode_scores(
        pairs, keep=["pos", "id1", "id2", "matched"], indexes=[index]
    )
    return scores.filter("score IS NOT NULL").select(
        "pos", "id1", "id2", "score", "matched"
    )


def fill_missing(pairs: DataFrame, fill_value: float = math.nan) -> DataFrame:
    """Replace null scores with ``fill_value`` and count each pair's replacements in ``n_filled``."""
    filled_scores = ", ".join(
        f"coalesce({score_at(i)}, {double_literal(fill_value)})"
        for i in ALL_SCORE_INDEXES
    )
    null_count_expr = " + ".join(
        f"int({score_at(i)} IS NULL)" for i in ALL_SCORE_INDEXES
    )
    return pairs.selectExpr(
        "pos", f"array({filled_scores}) AS scores", f"{null_count_expr} AS n_filled"
    )


def standardize(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Convert scores to z-scores using the nine-row ``profile``. Missing or constant scores become 0."""
    z_scores = dict.fromkeys(ALL_SCORE_INDEXES, "0D")
    for index, mean, stdev in (
        profile.filter("stdev > 0").select("score_index", "mean", "stdev").collect()
    ):
        z_scores[index] = (
            f"coalesce(({score_at(index)} - {double_literal(mean)}) / {double_literal(stdev)}, 0D)"
        )
    return pairs.selectExpr(
        "pos", f"array({', '.join(z_scores.values())}) AS z_scores", "matched"
    )
