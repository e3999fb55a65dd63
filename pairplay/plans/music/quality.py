"""Evaluation jobs for a saved model. See ``pairplay.plans.music.recommendations`` for ``model`` and ``store``."""

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators import evaluation, recommend
from pairplay.operators.recommend import LIST_LENGTH
from pairplay.operators.training import Settings
from pairplay.plans.music.inputs import STORED_PLAYS, MusicData
from pairplay.sources.models import CURRENT


def model_coverage(
    spark: SparkSession, source: str, *, model: str = CURRENT, store: str | None = None
) -> DataFrame:
    """Measure model staleness by the share of newly delivered plays that it cannot score."""
    data = MusicData(spark, source, store)
    return evaluation.coverage(data.model(model), data.delivered_totals())


def recommendation_exposure(
    spark: SparkSession,
    source: str,
    *,
    model: str = CURRENT,
    store: str | None = None,
    count: int = LIST_LENGTH,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Compare how often each artist in the model is recommended with the artist's actual listener count."""
    data = MusicData(spark, source, store, play_table)
    loaded_model = data.model(model)
    return evaluation.exposure(
        recommend.recommend_artists(loaded_model, count),
        loaded_model.artists,
        data.plays(),
    )


def model_ranking_metrics(
    spark: SparkSession,
    source: str,
    *,
    model: str = CURRENT,
    store: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Compute top-k ranking metrics for each user in the model against the plays delivered since training."""
    data = MusicData(spark, source, store)
    loaded_model = data.model(model)
    metrics = evaluation.ranking_metrics(
        recommend.recommend_artists(loaded_model, count), data.delivered_totals(), count
    )
    return metrics.join(loaded_model.users, "user_id", "left_semi")


def model_auc(
    spark: SparkSession,
    source: str,
    *,
    model: str = CURRENT,
    store: str | None = None,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Compute per-user AUC, with played artists as positives and the model's other artists as negatives."""
    data = MusicData(spark, source, store, play_table)
    return evaluation.auc(data.model(model), data.plays())


def model_loss(
    spark: SparkSession,
    source: str,
    *,
    model: str = CURRENT,
    store: str | None = None,
    regularization: float = Settings.regularization,
    alpha: float = Settings.alpha,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Compute the model's training loss on the stored plays."""
    data = MusicData(spark, source, store, play_table)
    return evaluation.loss(data.model(model), data.plays(), regularization, alpha)
