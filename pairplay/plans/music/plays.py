"""Inspect, canonicalize and maintain the play counts."""

from pyspark.sql import DataFrame, SparkSession

from pairplay.functions.expressions import named_columns
from pairplay.operators import aliases, catalog, listening, sampling
from pairplay.operators.ingest import PLAY_FORMAT
from pairplay.operators.sampling import DEFAULT_COUNT, DEFAULT_SEED
from pairplay.plans.lines import NewFiles, handle_malformed_lines
from pairplay.plans.music.inputs import STORED_PLAYS, TRAINING_TABLE, MusicData
from pairplay.session import run_concurrently
from pairplay.sources import records
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.location import Location
from pairplay.sources.scratch import resolve_output_location
from pairplay.sources.tables import PLAY_COUNTS, PLAY_LINES


def sample_plays(
    spark: SparkSession,
    source: str,
    *,
    count: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Sample exactly ``count`` complete play rows without replacement, writing JSON Lines to ``output`` if set."""
    sample = sampling.exact(
        MusicData(spark, source, play_table=play_table).plays("pos"), count, seed
    )
    if output:
        records.RATING.publish(sample, Location(spark, output))
    return sample


def sample_plays_with_replacement(
    spark: SparkSession,
    source: str,
    *,
    count: int = DEFAULT_COUNT,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Sample exactly ``count`` complete play rows with replacement, writing JSON Lines to ``output`` if set."""
    sample = sampling.exact_with_replacement(
        MusicData(spark, source, play_table=play_table).plays("pos"), count, seed
    )
    if output:
        records.RATING.publish(sample, Location(spark, output))
    return sample


def attach_names(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """Add the artist's first listed name to each play row, or null if there is none."""
    data = MusicData(spark, source, play_table=play_table)
    return catalog.attach_names(data.play_counts(), data.names())


def user_history(
    spark: SparkSession,
    source: str,
    *,
    user_id: int | None = None,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Return all play rows for ``user_id`` if given, otherwise for every requested user."""
    data = MusicData(spark, source, play_table=play_table)
    if user_id is not None:
        return data.play_counts().filter(f"user_id = {int(user_id)}")
    return listening.get_user_history(data.play_counts(), data.requests())


def top_played(
    spark: SparkSession,
    source: str,
    *,
    count: int = listening.FAVOURITE_COUNT,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Return each user's ``count`` most played artists."""
    return listening.top_played(
        MusicData(spark, source, play_table=play_table).totals(), count
    )


def play_data_summary(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """Profile the play counts before training: users, artists, ID range, anomalous counts and sparsity."""
    return listening.summarize_play_counts(
        MusicData(spark, source, play_table=play_table).play_counts()
    )


def user_listening_summary(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """Profile each user's listening to detect sparse histories, shared accounts and players stuck on repeat."""
    return listening.summarize_users(
        MusicData(spark, source, play_table=play_table).totals()
    )


def favourite_pairs(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """Count artist co-occurrences in users' favourites, a similarity measure that needs no model."""
    return listening.count_favourite_pairs(
        MusicData(spark, source, play_table=play_table).totals()
    )


def approx_artist_listeners(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct listeners per artist across the stored plays and new play files.

    A small sketch per artist is persisted in ``output`` for each input, and the estimate reads only
    those sketches. The first run sketches the stored plays; later runs ingest only new play files.
    """
    output_dir = resolve_output_location(spark, output)
    base_sketches, incremental_sketches = (
        KeyedTable(
            output_dir / table.name,
            listening.SKETCH_SCHEMA,
            ["artist_id"],
            listening.merge_sketches,
        )
        for table in (PLAY_COUNTS, PLAY_LINES)
    )

    def initialize_base_sketches() -> None:
        if not base_sketches.versions():
            base_sketches.replace(
                listening.listener_sketches(MusicData(spark, source).stored_plays())
            )

    def update_incremental_sketches() -> None:
        NewFiles(source, PLAY_FORMAT, incremental_sketches).load(
            listening.listener_sketches
        )

    run_concurrently(spark, [initialize_base_sketches, update_incremental_sketches])
    return listening.estimate_listeners(
        base_sketches.read().union(incremental_sketches.read())
    )


def canonicalize_plays(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """Canonicalize the play counts by resolving aliases one hop and merging rows with duplicate keys."""
    return MusicData(spark, source, play_table=play_table).corrected_totals()


def canonicalize_plays_through_chains(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """Canonicalize the play counts by resolving aliases transitively. IDs with cyclic chains are left unchanged."""
    data = MusicData(spark, source, play_table=play_table)
    resolved_aliases = aliases.transitive_closure(data.alias_map()).filter(
        "NOT is_cyclic"
    )
    return aliases.canonicalize(
        data.uncorrected_plays(),
        resolved_aliases.withColumnRenamed("final_id", "canonical_id"),
    )


def merge_new_plays(
    spark: SparkSession, source: str, *, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert plays from new files into ``output/training_table``, exactly once.

    The first run initializes the table from the canonicalized play counts. Files are marked as processed
    in the same commit as their plays, so a rerun or interruption cannot double-count or partially load one.
    ``outcome`` indicates whether each row was ``kept``, ``updated`` or ``inserted`` relative to the initial table.
    """
    data = MusicData(spark, source)
    output_dir = resolve_output_location(spark, output)
    schema = f"{listening.TOTALS_SCHEMA}, was_stored BOOLEAN, was_delivered BOOLEAN"
    table = KeyedTable(
        output_dir / TRAINING_TABLE, schema, listening.TOTALS_KEY, _sum_with_origin
    )
    new_files = NewFiles(source, PLAY_FORMAT, table)
    if new_files:
        handle_malformed_lines(
            new_files.together(),
            data.raw_aliases,
            strict=strict,
            quarantine=output_dir / "quarantine",
        )
    alias_map = data.alias_map()

    def prepare_updates(plays: DataFrame, is_incremental: bool) -> DataFrame:
        origin_flags = [
            f"{not is_incremental} AS was_stored",
            f"{is_incremental} AS was_delivered",
        ]
        return aliases.apply_aliases(plays, alias_map).selectExpr(
            "user_id", "artist_id", "plays", *origin_flags
        )

    if not table.versions():
        table.replace(prepare_updates(data.stored_plays(), is_incremental=False))
    new_files.load(lambda plays: prepare_updates(plays, is_incremental=True))
    outcome_expr = "CASE WHEN NOT was_delivered THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END"
    return table.read().selectExpr(
        "user_id", "artist_id", "plays", f"{outcome_expr} AS outcome"
    )


def _sum_with_origin(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "artist_id").agg(
        *named_columns(
            plays="sum(plays)",
            was_stored="bool_or(was_stored)",
            was_delivered="bool_or(was_delivered)",
        )
    )
