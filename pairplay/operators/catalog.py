"""Deduplicate and look up artist names, and find artists with missing names."""

from pyspark.sql import DataFrame

from pairplay.functions.expressions import named_columns
from pairplay.skew import skew_join


def first_name_per_artist(artists: DataFrame) -> DataFrame:
    """Return the name with the lowest ``pos`` for each ``artist_id``, even if that name is empty."""
    return artists.groupBy("artist_id").agg(*named_columns(name="min_by(name, pos)"))


def attach_names(df: DataFrame, names: DataFrame, costly: bool = False) -> DataFrame:
    """Add a ``name`` column, which is null for unknown artists. ``costly`` is passed to ``skew_join``."""
    return skew_join(df, names, "artist_id", "left", costly)


def filter_names_by_artist(df: DataFrame, names: DataFrame) -> DataFrame:
    """Filter ``names`` to the artists in ``df``. If there are few, Spark drops the other rows before any shuffle."""
    return names.join(df.select("artist_id").distinct(), "artist_id", "left_semi")


def resolve_name_requests(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Return one response per artist name request, deduplicating retries."""
    valid_requests = requests.filter("artist_id IS NOT NULL").select(
        "request_id", "artist_id"
    )
    responses = attach_names(
        valid_requests.distinct(), filter_names_by_artist(valid_requests, names)
    )
    return responses.selectExpr(
        "request_id", "artist_id", "name IS NOT NULL AS found", "name"
    )


def find_unnamed_artists(play_totals: DataFrame, names: DataFrame) -> DataFrame:
    """Return played artists that are missing from the catalog or have an empty name, with user and play counts."""
    artist_stats = play_totals.groupBy("artist_id").agg(
        *named_columns(n_users="count(*)", plays="sum(plays)")
    )
    listed_artists = names.selectExpr("artist_id", "name = '' AS is_empty")
    return (
        artist_stats.join(listed_artists, "artist_id", "left")
        .filter("is_empty IS NOT FALSE")
        .selectExpr(
            "artist_id",
            "IF(is_empty, 'empty_name', 'not_listed') AS reason",
            "n_users",
            "plays",
        )
    )
