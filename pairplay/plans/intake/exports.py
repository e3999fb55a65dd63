"""Exports for downstream systems. Each fails if ``output`` exists and returns the data read back after writing."""

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators.catalog import first_name_per_artist
from pairplay.operators.listening import format_play_lines
from pairplay.plans.intake.ingestion import ingest_artists, ingest_pairs
from pairplay.plans.music.inputs import MusicData
from pairplay.sources import records
from pairplay.sources.scratch import resolve_output_location
from pairplay.sources.text import publish_text_lines


def write_play_lines(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the play counts as a directory of text files in the raw play format, dropping rows with nulls."""
    return publish_text_lines(
        format_play_lines(MusicData(spark, source).plays()),
        resolve_output_location(spark, output),
    )


def export_pairs_json(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    strict: bool = False,
    quarantine: str | None = None
) -> DataFrame:
    """Write all pairs as JSON lines of ``{id1, id2, scores, matched}``, with null for a missing score."""
    pairs = ingest_pairs(spark, source, strict=strict, quarantine=quarantine)
    return records.PAIR.publish(pairs, resolve_output_location(spark, output))


def export_plays_json(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the play counts as JSON lines of ``{user, product, rating}``, dropping rows with nulls."""
    ratings = records.RATING.publish(
        MusicData(spark, source).plays(), resolve_output_location(spark, output)
    )
    return ratings.toDF("user_id", "artist_id", "rating")


def export_artists_json(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the artist catalog as JSON lines of ``{id, name}``, keeping the first name listed for each id."""
    artists = first_name_per_artist(ingest_artists(spark, source))
    return records.ARTIST.publish(artists, resolve_output_location(spark, output)).toDF(
        "artist_id", "name"
    )
