"""Ingestion jobs that parse text files into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators.ingest import (
    ALIAS_FORMAT,
    ARTIST_FORMAT,
    PAIR_FORMAT,
    PLAY_FORMAT,
    LineFormat,
)
from pairplay.plans.lines import RawInput, handle_malformed_lines
from pairplay.sources.lines import TextFiles
from pairplay.sources.location import Location
from pairplay.sources.quarantine import read_quarantine
from pairplay.sources.scratch import resolve_output_location
from pairplay.sources.tables import PAIR_LINES, is_parquet
from pairplay.sources.text import decode_file_name, write_text_files


def scan_lines(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Read a text file or directory as one row per line, with its file name and line number.

    Lines archived in a table are first restored as text files in the new directory ``output``. File names,
    order and text are then read only from those files, which verifies that the archive can be restored.
    """
    input_location = PAIR_LINES.locate(Location(spark, source))
    if not is_parquet(input_location):
        return TextFiles.at(input_location).read("file_name", "line_no")
    output_dir = resolve_output_location(spark, output)
    write_text_files(input_location.read_parquet(PAIR_LINES.schema), output_dir)
    lines = TextFiles.at(output_dir).read("file_name", "line_no")
    return lines.selectExpr(
        f"{decode_file_name('file_name')} AS file_name", "line_no", "line"
    )


def ingest_pairs(
    spark: SparkSession,
    source: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Parse linkage lines into pairs of record ids with nine scores and a match label.

    Headers are dropped wherever they occur, missing scores become null and malformed lines are quarantined.
    """
    return _ingest(spark, source, PAIR_FORMAT, strict, quarantine)


def ingest_plays(
    spark: SparkSession,
    source: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Parse play lines into user, artist and count without aggregating. Malformed lines are quarantined."""
    return _ingest(spark, source, PLAY_FORMAT, strict, quarantine)


def ingest_aliases(
    spark: SparkSession,
    source: str,
    *,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Parse alias lines into an alias id and its canonical artist id. Invalid lines are quarantined."""
    return _ingest(spark, source, ALIAS_FORMAT, strict, quarantine)


def ingest_artists(spark: SparkSession, source: str) -> DataFrame:
    """Parse artist lines into ids and trimmed names, skipping malformed lines. Ids are not deduplicated."""
    return RawInput.open(spark, source, ARTIST_FORMAT).rows("pos")


def _ingest(
    spark: SparkSession,
    source: str,
    kind: LineFormat,
    strict: bool,
    quarantine: str | None,
) -> DataFrame:
    raw = RawInput.open(spark, source, kind)
    handle_malformed_lines(
        raw, strict=strict, quarantine=resolve_output_location(spark, quarantine)
    )
    return raw.rows("pos")


def quarantine_bad_lines(
    spark: SparkSession, source: str, *, quarantine: str | None = None
) -> DataFrame:
    """Validate all four raw inputs and return the quarantined lines with their rejection reasons.

    Reruns are idempotent: only lines that are not already quarantined are added.
    """
    data_dir = Location(spark, source)
    quarantine_location = resolve_output_location(spark, quarantine)
    inputs = [
        RawInput.in_folder(data_dir, line_format)
        for line_format in (PAIR_FORMAT, PLAY_FORMAT, ARTIST_FORMAT, ALIAS_FORMAT)
    ]
    handle_malformed_lines(*inputs, strict=False, quarantine=quarantine_location)
    return read_quarantine(quarantine_location).select(
        "source_table", "pos", "line", "reason"
    )


def delivery_report(spark: SparkSession, source: str) -> DataFrame:
    """Report line counts and reject rates per linkage and play file, to identify providers sending bad data."""

    def count_lines_by_file(line_format: LineFormat) -> DataFrame:
        lines = RawInput.in_folder(Location(spark, source), line_format).lines.read(
            "file_name"
        )
        return line_format.tally(lines, by=["file_name"]).selectExpr(
            f"'{line_format.table}' AS source_table", "*"
        )

    return (
        count_lines_by_file(PAIR_FORMAT)
        .union(count_lines_by_file(PLAY_FORMAT))
        .selectExpr("*", "n_rejects / n_lines AS reject_share")
    )
