"""Listening activity reports. *Totals* are play counts aggregated to one row per user and artist."""

from pyspark.sql import DataFrame

from pairplay.functions.expressions import double_literal, named_columns
from pairplay.operators.ranking import top_per_group, top_rows
from pairplay.skew import skew_join
from pairplay.sources.scratch import stage

TOTALS_SCHEMA = "user_id BIGINT, artist_id BIGINT, plays BIGINT"
TOTALS_KEY = ("user_id", "artist_id")
SKETCH_SCHEMA = "artist_id BIGINT, n_rows BIGINT, sketch BINARY"

# How many of a user's most played artists count as favourites.
FAVOURITE_COUNT = 5

# 2^13 registers per sketch: at most 8 KiB (far less at low cardinality), with a standard error of about 1%.
_SKETCH_BITS = 13

_IS_COMPLETE = "user_id IS NOT NULL AND artist_id IS NOT NULL AND plays IS NOT NULL"


def drop_incomplete_rows(play_counts: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``, ``artist_id`` or ``plays``."""
    return play_counts.filter(_IS_COMPLETE)


def sum_plays(plays: DataFrame) -> DataFrame:
    """Sum plays per user and artist. The composite key avoids skew from popular artists or shared accounts."""
    return plays.groupBy("user_id", "artist_id").agg(*named_columns(plays="sum(plays)"))


def get_positive_totals(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Return positive totals for the given distinct artists, filtering to those artists before aggregating."""
    return sum_plays(
        skew_join(plays, artists.select("artist_id"), "artist_id", "left_semi")
    ).filter("plays > 0")


def format_play_lines(plays: DataFrame) -> DataFrame:
    """Serialize each row as a line in the raw play format."""
    return plays.selectExpr("concat_ws(' ', user_id, artist_id, plays) AS line")


def count_listeners(totals: DataFrame) -> DataFrame:
    """Count listeners and sum plays per artist, using only positive totals."""
    return (
        totals.filter("plays > 0")
        .groupBy("artist_id")
        .agg(*named_columns(listeners="count(*)", plays="sum(plays)"))
    )


def get_top_artists(totals: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` artists by listener count, breaking ties by most plays, then smallest id."""
    return top_rows(count_listeners(totals), ["-listeners", "-plays", "artist_id"], k)


def compute_listener_trends(
    earlier_plays: DataFrame, later_plays: DataFrame
) -> DataFrame:
    """Compare each artist's listener count across two periods and score the change as ``surprise``.

    The expected count assumes that the artist keeps the same share of listeners. ``surprise`` is the Poisson
    z-score against that expectation, smoothed so that a new artist's first listener is not an outlier.
    """
    period_plays = earlier_plays.selectExpr(
        "user_id", "artist_id", "plays AS earlier", "0L AS later"
    ).union(later_plays.selectExpr("user_id", "artist_id", "0L", "plays"))
    listener_counts = stage(
        period_plays.groupBy("user_id", "artist_id")
        .agg(*named_columns(listened="sum(earlier) > 0", listens="sum(later) > 0"))
        .filter("listened OR listens")
        .groupBy("artist_id")
        .agg(
            *named_columns(
                listeners_before="count_if(listened)",
                listeners_now="count_if(listens)",
                new_listeners="count_if(NOT listened)",
            )
        )
    )
    growth_factor = listener_counts.selectExpr(
        "coalesce(try_divide(sum(listeners_now), sum(listeners_before)), 0D)"
    ).first()[0]
    return listener_counts.selectExpr(
        "*", f"listeners_before * {double_literal(growth_factor)} AS expected_listeners"
    ).selectExpr(
        "*",
        "(listeners_now - expected_listeners) / sqrt(expected_listeners + 1) AS surprise",
    )


def top_played(totals: DataFrame, k: int = FAVOURITE_COUNT) -> DataFrame:
    """Return each user's ``k`` most played artists, breaking ties by smallest id."""
    ranked = top_per_group(totals, "user_id", "plays DESC, artist_id", k)
    return ranked.select("user_id", "place", "artist_id", "plays")


def get_user_history(play_counts: DataFrame, users: DataFrame) -> DataFrame:
    """Return all rows for the given users. Duplicates in ``users`` do not duplicate output rows."""
    return skew_join(
        play_counts, users.select("user_id").distinct(), "user_id", "left_semi"
    )


def summarize_play_counts(play_counts: DataFrame) -> DataFrame:
    """Compute a one-row summary of exact counts, value ranges and density in a single scan."""
    masked_columns = [
        f"IF({_IS_COMPLETE}, {name}, NULL) AS {name}"
        for name in ("user_id", "artist_id", "plays")
    ]
    user_artist_stats = (
        play_counts.selectExpr(*masked_columns)
        .groupBy("user_id", "artist_id")
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_not_positive="count_if(plays <= 0)",
                total_plays="sum(plays)",
                min_plays="min(plays)",
                max_plays="max(plays)",
            )
        )
    )
    return user_artist_stats.agg(
        *named_columns(
            n_rows="coalesce(sum(n_rows), 0)",
            n_incomplete="coalesce(sum(IF(user_id IS NULL, n_rows, 0)), 0)",
            n_users="count(DISTINCT user_id)",
            n_artists="count(DISTINCT artist_id)",
            n_combinations="count(user_id)",
            n_not_positive="coalesce(sum(n_not_positive), 0)",
            total_plays="coalesce(sum(total_plays), 0)",
            min_plays="min(min_plays)",
            max_plays="max(max_plays)",
            max_user_id="max(user_id)",
            max_artist_id="max(artist_id)",
        )
    ).selectExpr(
        "*", "try_divide(n_combinations, double(n_users) * n_artists) AS density"
    )


def summarize_users(totals: DataFrame) -> DataFrame:
    """Compute the count, sum, maximum and exact median of each user's positive totals, and their favourites' share.

    Totals are pre-aggregated into a histogram, so each window partition holds only a user's *distinct* totals.
    It stays small even with millions of artists, since n distinct totals require at least n^2/2 plays.
    """
    histogram = (
        totals.filter("plays > 0")
        .groupBy("user_id", "plays")
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY user_id ORDER BY plays DESC) - n AS n_above",
            "sum(n) OVER (PARTITION BY user_id) AS n_all",
        )
    )

    def build_nth_total_expr(offset: str) -> str:
        return f"max(IF({offset} BETWEEN n_above AND n_above + n - 1, plays, NULL))"

    return histogram.groupBy("user_id").agg(
        *named_columns(
            n_artists="sum(n)",
            plays="sum(n * plays)",
            max_plays="max(plays)",
            median_plays=f"({build_nth_total_expr('(n_all - 1) DIV 2')} + {build_nth_total_expr('n_all DIV 2')}) / 2",
            favourite_share=f"sum(plays * least(n, greatest({FAVOURITE_COUNT} - n_above, 0))) / sum(n * plays)",
        )
    )


def count_favourite_pairs(totals: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for artist pairs in users' five favourites.

    Each user contributes at most ten pairs, so the cost is linear in the number of users.
    """
    favourites = stage(top_played(totals).select("user_id", "artist_id"))
    fan_counts = favourites.groupBy("artist_id").count()
    pair_counts = (
        favourites.groupBy("user_id")
        .agg(*named_columns(artists="collect_list(artist_id)"))
        .selectExpr("explode(artists) AS artist_a", "artists")
        .selectExpr("artist_a", "explode(artists) AS artist_b")
        .filter("artist_a < artist_b")
        .groupBy("artist_a", "artist_b")
        .agg(*named_columns(n_users="count(*)"))
    )
    for side in "ab":
        pair_counts = skew_join(
            pair_counts,
            fan_counts.toDF(f"artist_{side}", f"fans_{side}"),
            f"artist_{side}",
            costly=True,
        )
    return pair_counts.selectExpr(
        "artist_a",
        "artist_b",
        "n_users",
        "n_users / (fans_a + fans_b - n_users) AS jaccard",
    )


def listener_sketches(plays: DataFrame) -> DataFrame:
    """For each artist, count the rows with positive plays and build a HyperLogLog sketch of their user ids."""
    sketch_expr = f"hll_sketch_agg(user_id, {_SKETCH_BITS})"
    return (
        plays.filter("plays > 0")
        .groupBy("artist_id")
        .agg(*named_columns(n_rows="count(*)", sketch=sketch_expr))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per artist. A user who appears in several sketches is counted once."""
    return sketches.groupBy("artist_id").agg(
        *named_columns(n_rows="sum(n_rows)", sketch="hll_union_agg(sketch)")
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Return each artist's row count and approximate distinct listener count across all sketches."""
    return merge_sketches(sketches).selectExpr(
        "artist_id", "n_rows", "hll_sketch_estimate(sketch) AS listeners"
    )
