"""Resolve, apply and audit artist id aliases, and compute their transitive closure."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pairplay import limits
from pairplay.functions.expressions import named_columns
from pairplay.skew import find_hot_keys, skew_join
from pairplay.sources.scratch import stage, stage_with_cleanup

MAP_SCHEMA = "alias_id BIGINT, canonical_id BIGINT, pos BIGINT"

# Path lookups per transitive closure pass. With n lookups, each pass multiplies the path length by n + 1.
_LOOKUPS_PER_PASS = 3


def resolve(aliases: DataFrame) -> DataFrame:
    """Deduplicate by ``alias_id``, keeping ``canonical_id`` and ``pos`` from the row with the highest ``pos``."""
    return aliases.groupBy("alias_id").agg(
        *named_columns(canonical_id="max_by(canonical_id, pos)", pos="max(pos)")
    )


def apply_aliases(
    plays: DataFrame, alias_map: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Map each aliased ``artist_id`` to its canonical id (one hop only) and flag the rows that changed.

    ``tasks`` is passed to ``skew_join``.
    """
    alias_lookup = alias_map.selectExpr("alias_id AS artist_id", "canonical_id")
    return skew_join(plays, alias_lookup, "artist_id", "left", tasks=tasks).selectExpr(
        "user_id",
        "coalesce(canonical_id, artist_id) AS artist_id",
        "plays",
        "(canonical_id != artist_id) IS TRUE AS remapped",
    )


def canonicalize(plays: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Apply aliases and aggregate by user and artist, preserving each user's total plays.

    Few rows share a key, so map-side aggregation would buffer almost all of a task's input. Large inputs are
    therefore repartitioned into bounded partitions first. Only hot-key users, who may have arbitrarily many
    rows per artist, still use map-side aggregation. An alias map too large to broadcast is joined with the
    same number of tasks, since each join task sorts all of its rows.
    """
    group_keys = ("user_id", "artist_id")
    aggregations = named_columns(
        plays="sum(plays)", n_rows="count(*)", n_remapped="count_if(remapped)"
    )

    def aggregate_map_side(df: DataFrame, tasks: int | None = None) -> DataFrame:
        return (
            apply_aliases(df, alias_map, tasks).groupBy(*group_keys).agg(*aggregations)
        )

    def repartition_and_aggregate(df: DataFrame, tasks: int) -> DataFrame:
        return (
            apply_aliases(df, alias_map, tasks)
            .repartition(tasks, *group_keys)
            .groupBy(*group_keys)
            .agg(*aggregations)
        )

    min_tasks = math.ceil(plays.count() / limits.ROWS_PER_TASK)
    if min_tasks <= 1:
        return aggregate_map_side(plays)
    tasks = max(min_tasks, plays.sparkSession.sparkContext.defaultParallelism)
    hot_keys = find_hot_keys(plays, "user_id")
    if hot_keys is None:
        return repartition_and_aggregate(plays, tasks)
    hot_plays, other_plays = (
        plays.join(broadcast(hot_keys), expr("user_id <=> hot_key"), how)
        for how in ("semi", "anti")
    )
    return repartition_and_aggregate(other_plays, tasks).union(
        aggregate_map_side(hot_plays, tasks)
    )


def transitive_closure(alias_map: DataFrame) -> DataFrame:
    """Resolve each alias to a terminal id (unmapped or self-mapped), flagging non-terminating paths as ``is_cyclic``.

    Uses pointer jumping: unresolved paths are extended by the previous pass's paths, so the number of passes
    is logarithmic in the longest chain. A chain has an id at every distance from its terminal id, so if a
    pass resolves no path, all remaining paths must be on a cycle or lead into one.
    """
    return stage_with_cleanup(
        alias_map.sparkSession, lambda: _resolve_alias_chains(alias_map)
    )


def _resolve_alias_chains(alias_map: DataFrame) -> DataFrame:
    paths = stage(
        alias_map.selectExpr(
            "alias_id",
            "canonical_id AS reached",
            "bigint(alias_id != canonical_id) AS hops",
            "alias_id = canonical_id AS finished",
        )
    )
    resolved_paths: list[DataFrame] = []
    prev_n_unresolved = None
    n_unresolved = paths.filter("NOT finished").count()
    while n_unresolved not in (0, prev_n_unresolved):
        known_paths = reduce(DataFrame.union, resolved_paths, paths)
        resolved_paths.append(paths.filter("finished"))
        paths = stage(
            reduce(
                _extend_paths,
                [known_paths] * _LOOKUPS_PER_PASS,
                paths.filter("NOT finished"),
            )
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter("NOT finished").count()
    return reduce(DataFrame.union, resolved_paths, paths).selectExpr(
        "alias_id",
        "IF(finished, reached, NULL) AS final_id",
        "IF(finished, hops, NULL) AS hops",
        "NOT finished AS is_cyclic",
    )


def _extend_paths(walks: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its current endpoint. Resolved paths are unchanged."""
    next_paths = known.toDF("reached", "next_reached", "next_hops", "next_finished")
    return skew_join(walks, next_paths, "reached", "left").selectExpr(
        "alias_id",
        "coalesce(next_reached, reached) AS reached",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_finished, true) AS finished",
    )


def audit_aliases(
    aliases: DataFrame, artists: DataFrame, plays: DataFrame
) -> DataFrame:
    """Report conflicting targets, self-references, chains, unlisted targets and affected plays for each alias."""
    mappings = (
        aliases.groupBy("alias_id", "canonical_id")
        .agg(*named_columns(pos="max(pos)"))
        .groupBy("alias_id")
        .agg(
            *named_columns(
                canonical_id="max_by(canonical_id, pos)", n_targets="count(*)"
            )
        )
    )
    next_hops = mappings.selectExpr(
        "alias_id AS canonical_id", "canonical_id AS next_id"
    )
    listed_artists = artists.selectExpr(
        "artist_id AS canonical_id", "true AS listed"
    ).distinct()
    play_totals = plays.groupBy("artist_id").sum("plays").toDF("alias_id", "plays")

    mappings = skew_join(mappings, next_hops, "canonical_id", "left")
    mappings = skew_join(mappings, listed_artists, "canonical_id", "left")
    return mappings.join(play_totals, "alias_id", "left").selectExpr(
        "alias_id",
        "canonical_id",
        "n_targets",
        "alias_id = canonical_id AS is_self",
        "(next_id != canonical_id) IS TRUE AS is_chained",
        "listed IS TRUE AS target_listed",
        "coalesce(plays, 0) AS plays_affected",
    )
