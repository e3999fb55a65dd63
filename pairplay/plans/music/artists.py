"""Jobs for the artist catalog and its aliases."""

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators import aliases, catalog, duplicates, listening
from pairplay.operators.ingest import ALIAS_FORMAT, ARTIST_FORMAT
from pairplay.plans.lines import RawInput
from pairplay.plans.music.inputs import STORED_PLAYS, MusicData
from pairplay.sources.scratch import stage


def lookup_artists(
    spark: SparkSession, source: str, *, artist_id: int | None = None
) -> DataFrame:
    """Look up artist names for all logged requests, or only for ``artist_id`` if it is given.

    Returns the first name listed for each id; aliases are not resolved.
    """
    artists = RawInput.open(spark, source, ARTIST_FORMAT).rows("pos")
    if artist_id is None:
        requests = MusicData(spark, source).requests()
    else:
        requests = spark.sql(
            "SELECT bigint(NULL) AS request_id, bigint(:id) AS artist_id",
            {"id": artist_id},
        )
        artists = artists.filter(f"artist_id = {int(artist_id)}")
    return catalog.resolve_name_requests(
        requests, catalog.first_name_per_artist(artists)
    )


def resolve_aliases(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the alias file to one target per alias id, keeping the last well-formed line."""
    return aliases.resolve(RawInput.open(spark, source, ALIAS_FORMAT).rows("pos")).drop(
        "pos"
    )


def alias_closure(spark: SparkSession, source: str) -> DataFrame:
    """Resolve aliases transitively to their final id and flag cycles."""
    return aliases.transitive_closure(resolve_aliases(spark, source))


def alias_audit(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """Check every alias for conflicts, self-references, chains and unknown targets, and report the plays it remaps."""
    data = MusicData(spark, source, play_table=play_table)
    return aliases.audit_aliases(
        data.raw_aliases.rows("pos"), data.raw_artists.rows(), data.uncorrected_plays()
    )


def alias_candidates(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """Propose new aliases among ids whose names differ only in case, whitespace or Unicode normalization form."""
    data = MusicData(spark, source, play_table=play_table)
    normalized_names = duplicates.normalize_artist_names(
        data.names(), data.alias_map(), data.uncorrected_plays()
    )
    return duplicates.find_exact_name_matches(normalized_names)


def misspelled_artists(
    spark: SparkSession,
    source: str,
    *,
    short_length: int = 6,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Propose aliases for ids whose name is one edit away from that of an artist with more plays.

    ``canonical_id`` is the current alias target: null for a new candidate, and worth reviewing if it differs
    from the suggestion. Plays are counted after applying aliases, and a known alias id is never suggested.
    Names shorter than ``short_length`` characters are prone to false positives and are flagged ``is_short``.
    """
    data = MusicData(spark, source, play_table=play_table)
    alias_map = data.alias_map()
    canonical_plays = aliases.apply_aliases(data.uncorrected_plays(), alias_map)
    return duplicates.find_fuzzy_name_matches(
        duplicates.normalize_artist_names(data.names(), alias_map, canonical_plays),
        short_length,
    )


def unnamed_artists(
    spark: SparkSession, source: str, *, play_table: str = STORED_PLAYS
) -> DataFrame:
    """List played artists that have no catalog name after applying aliases, with their play totals."""
    data = MusicData(spark, source, play_table=play_table)
    return catalog.find_unnamed_artists(data.corrected_totals(), data.names())


def artist_chart(
    spark: SparkSession,
    source: str,
    *,
    count: int = 100,
    play_table: str = STORED_PLAYS,
) -> DataFrame:
    """Rank the top ``count`` artists by number of listeners, with aliases applied and names attached."""
    data = MusicData(spark, source, play_table=play_table)
    top_artists = stage(listening.get_top_artists(data.corrected_totals(), count))
    named_artists = catalog.attach_names(
        top_artists, catalog.filter_names_by_artist(top_artists, data.names())
    )
    return named_artists.select("place", "artist_id", "name", "listeners", "plays")


def trending_artists(spark: SparkSession, source: str) -> DataFrame:
    """Compare each artist's listener count in the incoming plays with the count expected from the stored plays."""
    data = MusicData(spark, source)
    alias_map = data.alias_map()
    baseline_plays, incoming_plays = (
        aliases.apply_aliases(plays, alias_map)
        for plays in (data.stored_plays(), data.delivered_plays())
    )
    return listening.compute_listener_trends(baseline_plays, incoming_plays)
