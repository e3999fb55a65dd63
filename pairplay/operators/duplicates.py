"""Detect likely duplicate artist ids and suggest alias mappings.

Similar names share a blocking key, and each is matched only to the most played id for that key. This avoids
pairwise comparisons and never collects all the names for a hot key in a single task.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, explode, expr

from pairplay import limits
from pairplay.functions.expressions import named_columns
from pairplay.functions.spelling import blocking_keys, plain_spellings, quarter_patterns
from pairplay.operators.factors import group_round_robin
from pairplay.session import create_small_df
from pairplay.skew import skew_join
from pairplay.sources.scratch import stage

# Sort by plays descending, breaking ties by smallest artist id.
_POPULARITY_SORT_KEY = "struct(-plays AS rank, artist_id)"

_CANDIDATE_SCHEMA = "artist_id BIGINT, leader STRUCT<rank: BIGINT, artist_id: BIGINT>"

_NAMES_PER_BATCH = 2_000


def normalize_artist_names(
    names: DataFrame, alias_map: DataFrame, plays: DataFrame
) -> DataFrame:
    """Stage the named artists with their total ``plays``, normalized ``spelling`` and nullable ``canonical_id``."""
    play_totals = plays.groupBy("artist_id").agg(*named_columns(plays="sum(plays)"))
    return stage(
        names.where("name != ''")
        .join(
            alias_map.selectExpr("alias_id AS artist_id", "canonical_id"),
            "artist_id",
            "left",
        )
        .join(play_totals, "artist_id", "left")
        .fillna(0, "plays")
        .withColumn("spelling", arrow_udf(plain_spellings, "string")("name"))
    )


def find_exact_name_matches(artists: DataFrame) -> DataFrame:
    """Suggest the most played id among unaliased artists whose names differ only in case, spacing or Unicode form."""
    artists = artists.where("canonical_id IS NULL")
    duplicate_groups = (
        artists.groupBy("spelling")
        .agg(
            *named_columns(
                suggested_id=f"min({_POPULARITY_SORT_KEY}).artist_id",
                group_size="count(*)",
            )
        )
        .where("group_size > 1")
    )
    return (
        skew_join(artists, duplicate_groups, "spelling")
        .where("artist_id != suggested_id")
        .select("artist_id", "name", "suggested_id", "group_size")
    )


def find_fuzzy_name_matches(artists: DataFrame, short_length: int) -> DataFrame:
    """For each artist, suggest the most played canonical id at edit distance 1, provided it has more plays.

    An edit is one insertion, deletion or substitution. Aliased ids are never suggested, and plays strictly
    increase along suggestions, so applying them all cannot create a cycle. ``is_short`` flags matches
    with a spelling shorter than ``short_length``, which are prone to false positives.
    """
    suggestions = (
        _generate_candidates(artists)
        .groupBy("artist_id")
        .agg(*named_columns(suggested_id="min(leader).artist_id"))
        .where("suggested_id != artist_id")
        .join(artists, "artist_id")
    )
    targets = artists.selectExpr(
        "artist_id AS suggested_id",
        "name AS suggested_name",
        "plays AS suggested_plays",
        "spelling AS right_spelling",
    )
    return (
        skew_join(suggestions, targets, "suggested_id", costly=True)
        .where(
            "suggested_plays > plays AND levenshtein(spelling, right_spelling, 1) = 1"
        )
        .withColumn(
            "is_short",
            expr(
                f"least(length(spelling), length(right_spelling)) < {int(short_length)}"
            ),
        )
        .select(
            "artist_id",
            "name",
            "plays",
            *targets.columns[:3],
            "canonical_id",
            "is_short",
        )
    )


def _generate_candidates(artists: DataFrame) -> DataFrame:
    """Return ``artist_id, leader`` rows that include each typo pattern's most played canonical id, if it has more plays.

    A name has two patterns per character, too many to shuffle. Instead, the name is shuffled once for each of its
    four blocking keys, and patterns are generated within the bucket, which holds every name that could share them.
    Patterns are only shuffled for hot keys that would fill half a bucket (at most two such keys per bucket).
    Hot keys are detected by sampling, which affects partitioning but never the result.
    """
    keyed_names = artists.selectExpr(
        "bigint(artist_id) AS artist_id",
        "plays",
        "coalesce(canonical_id, artist_id) = artist_id AS is_right",
        "spelling",
        f"posexplode({blocking_keys('spelling')}) AS (quarter, half)",
    ).where("artist_id IS NOT NULL")
    n_patterns = artists.selectExpr(
        "coalesce(sum(2 * length(spelling) + 1), 0)"
    ).first()[0]
    n_cores = artists.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        1,
        math.ceil(n_patterns / limits.ROWS_PER_TASK),
        min(n_cores, n_patterns // limits.ROWS_PER_GROUP),
    )

    def generate_by_bucket(df: DataFrame) -> DataFrame:
        bucketed = df.selectExpr(
            "* EXCEPT (half)", f"pmod(half, {n_buckets}) AS bucket"
        )
        return group_round_robin(bucketed, "bucket", n_buckets).applyInArrow(
            _generate_bucket_candidates, _CANDIDATE_SCHEMA
        )

    # Each blocking key generates about one pattern for every two characters of the name.
    key_loads = (
        keyed_names.sample(limits.SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("half")
        .agg(*named_columns(load="sum(length(spelling))"))
    )
    hot_keys = key_loads.where(
        f"load > {limits.ROWS_PER_TASK * limits.SKEW_SAMPLE_FRACTION}"
    ).select("half")
    if n_buckets == 1 or not (hot_key_rows := hot_keys.collect()):
        return generate_by_bucket(keyed_names)
    broadcast_hot_keys = broadcast(
        create_small_df(artists.sparkSession, hot_key_rows, "half BIGINT")
    )
    bucket_candidates = generate_by_bucket(
        keyed_names.join(broadcast_hot_keys, "half", "left_anti")
    )
    return bucket_candidates.union(
        _generate_candidates_by_pattern(
            keyed_names.join(broadcast_hot_keys, "half", "left_semi")
        )
    )


def _generate_bucket_candidates(names: pa.Table) -> pa.Table:
    batches = names.to_batches(_NAMES_PER_BATCH)
    patterns = pa.chunked_array(
        [quarter_patterns(batch["spelling"], batch["quarter"]) for batch in batches]
    )
    row_idx = np.repeat(
        np.arange(len(names)), pc.list_value_length(patterns).to_numpy()
    )
    pattern_codes, unique_patterns = pd.factorize(pc.list_flatten(patterns).to_numpy())
    ids, plays, is_canonical = (
        names[column].to_numpy() for column in ("artist_id", "plays", "is_right")
    )

    sort_order = np.lexsort((ids, -plays, ~is_canonical))
    min_ranks = np.full(len(unique_patterns), len(names))
    np.minimum.at(min_ranks, pattern_codes, np.argsort(sort_order)[row_idx])
    candidate_idx = sort_order[min_ranks[pattern_codes]]
    is_eligible = is_canonical[candidate_idx] & (plays[candidate_idx] > plays[row_idx])
    row_idx = row_idx[is_eligible]
    candidate_idx = candidate_idx[is_eligible]
    sort_keys = pa.StructArray.from_arrays(
        [-plays[candidate_idx], ids[candidate_idx]], ["rank", "artist_id"]
    )
    return pa.table({"artist_id": ids[row_idx], "leader": sort_keys})


def _generate_candidates_by_pattern(keyed_names: DataFrame) -> DataFrame:
    """Find each pattern's top candidate by partial aggregation and join it back, which scales to any group size."""
    pattern = explode(
        arrow_udf(quarter_patterns, "array<bigint>")("spelling", "quarter")
    )
    artist_patterns = stage(
        keyed_names.select("artist_id", "plays", "is_right", pattern.alias("pattern"))
    )
    top_candidates = (
        artist_patterns.groupBy("pattern")
        .agg(
            *named_columns(
                leader=f"min({_POPULARITY_SORT_KEY}) FILTER (WHERE is_right)",
                n_members="count(*)",
            )
        )
        .where("n_members > 1 AND leader IS NOT NULL")
    )
    return skew_join(artist_patterns, top_candidates, "pattern").select(
        "artist_id", "leader"
    )
