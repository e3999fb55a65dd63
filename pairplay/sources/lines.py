"""Line-oriented sources backed by text files or an archive table.

Both sources expose the columns of ``LINE_SCHEMA``. Callers request only the columns they need, because
numbering the lines of text files takes an extra counting pass that most jobs can skip.
"""

from __future__ import annotations

import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, regexp_replace

from pairplay.functions.expressions import named_columns
from pairplay.session import create_small_df, with_fixed_splits
from pairplay.skew import broadcast_if_small, skew_join
from pairplay.sources.location import Location
from pairplay.sources.scratch import stage
from pairplay.sources.tables import LINE_SCHEMA, is_parquet, read_table
from pairplay.sources.text import FILE_TIME

# Metadata columns that identify the origin of a line.
ORIGIN_COLUMNS = ("pos", "file_name", "file_time", "line_no")

# For text files, ``pos`` packs the line number into the low bits and the file index (by name) into the high bits.
_LINE_BITS = 40
_POS = f"shiftleft(file_no, {_LINE_BITS}) + line_no"

# File indexes shift as new files arrive, so across runs, order numbered lines by this column and then by ``pos``.
TEXT_FILE = "IF(line_no IS NULL, NULL, file_name) AS text_file"

_SPLIT_COLUMNS = ("path", "split_start", "split_length")
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def open_lines(location: Location) -> LineSource:
    """Open a Parquet table of lines, a text file or a directory of text files."""
    return (
        LineTable(read_table(location, LINE_SCHEMA))
        if is_parquet(location)
        else TextFiles.at(location)
    )


class LineSource(ABC):
    """An ordered source of text lines, each associated with a file."""

    @abstractmethod
    def read(self, *origin_cols: str) -> DataFrame:
        """Read all lines, selecting the requested ``ORIGIN_COLUMNS`` followed by ``line``."""

    @abstractmethod
    def find(self, condition: str) -> DataFrame:
        """Return lines matching a highly selective SQL predicate on ``line``, with all origin columns, in one pass."""

    @abstractmethod
    def count(self) -> int:
        """Return the number of lines."""

    @abstractmethod
    def leading(self, limit: int) -> DataFrame:
        """Return ``pos, line`` for at most the first ``limit`` lines, without reading the remaining text."""

    @abstractmethod
    def file_names(self) -> DataFrame:
        """Return the distinct ``file_name`` values."""

    @abstractmethod
    def between(self, first: str, last: str) -> LineSource:
        """Filter to files with names between ``first`` and ``last``, inclusive."""

    @abstractmethod
    def without(self, excluded_df: DataFrame) -> LineSource:
        """Exclude files whose ``file_name`` appears in ``excluded_df``."""

    def with_current_pos(self, df: DataFrame) -> DataFrame:
        """Refresh the ``pos`` values that earlier runs stored alongside ``TEXT_FILE``."""
        return df


class LineTable(LineSource):
    """A line source backed by a table that already includes the origin columns."""

    def __init__(self, df: DataFrame):
        self._rows = df

    def read(self, *origin_cols: str) -> DataFrame:
        return self._rows.select(*origin_cols, "line")

    def find(self, condition: str) -> DataFrame:
        return self._rows.filter(condition)

    def count(self) -> int:
        return self._rows.count()

    def leading(self, limit: int) -> DataFrame:
        max_pos = (
            self._rows.select("pos")
            .orderBy("pos")
            .limit(limit)
            .selectExpr("coalesce(max(pos), 0)")
            .first()[0]
        )
        return self.read("pos").filter(f"pos <= {max_pos}")

    def file_names(self) -> DataFrame:
        return self._rows.select("file_name").distinct()

    def between(self, first: str, last: str) -> LineTable:
        return LineTable(self._rows.filter(col("file_name").between(first, last)))

    def without(self, excluded_df: DataFrame) -> LineTable:
        return LineTable(skew_join(self._rows, excluded_df, "file_name", "left_anti"))


class _FileEntry(NamedTuple):
    """An entry in Spark's file listing."""

    uri: str
    uri_path: str
    file_name: str
    file_no: int


class TextFiles(LineSource):
    """A line source backed by text files, ordered by name (the path relative to the source directory).

    ``line_no`` is 1-based within each file. Neither it nor ``pos`` depends on the input splits: one pass
    counts the lines per split, and later passes offset each split by the lines that precede it.
    The text itself is never sorted or shuffled.
    """

    def __init__(self, text: DataFrame, files: Sequence[_FileEntry]):
        self._spark = text.sparkSession
        self._files = files
        self._lines = text.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_block_length AS split_length",
            f"{FILE_TIME} AS file_time",
            "value AS line",
        )
        self._splits: DataFrame | None = None

    @classmethod
    def at(cls, source: Location, first_file_no: int = 0) -> TextFiles:
        """Open the file at ``source``, or all files under that directory recursively."""
        text = source.spark.read.text(source.path, recursiveFileLookup=True)
        return cls(text, _describe_files(source, text.inputFiles(), first_file_no))

    @classmethod
    def among(
        cls, source: Location, paths: Sequence[str], first_file_no: int
    ) -> TextFiles:
        """Open specific files under the ``source`` directory, given their full paths."""
        text = _read_literal_paths(source.spark, paths)
        return cls(text, _describe_files(source, text.inputFiles(), first_file_no))

    def read(self, *origin_cols: str) -> DataFrame:
        if "pos" in origin_cols or "line_no" in origin_cols:
            if self._splits is None:
                self._splits = self._locate_splits(self._count_by_split())
            return self._number(self._with_row_ids).select(*origin_cols, "line")
        lines = (
            self._with_file(self._lines) if "file_name" in origin_cols else self._lines
        )
        return lines.select(*origin_cols, "line")

    def find(self, condition: str) -> DataFrame:
        # Each matching line forms its own group, so one pass both finds matches and counts lines per split.
        groups = stage(
            self._count_by_split(
                f"IF({condition}, struct(row_id, file_time, line), NULL) AS found"
            )
        )
        self._splits = self._locate_splits(groups)
        return self._number(
            groups.filter("found IS NOT NULL").select(*_SPLIT_COLUMNS, "found.*")
        ).select(*ORIGIN_COLUMNS, "line")

    def count(self) -> int:
        if self._splits is None:
            return self._lines.count()
        return self._splits.selectExpr("coalesce(sum(n_lines), 0)").first()[0]

    def leading(self, limit: int) -> DataFrame:
        first_split = (
            self._only(self._files[:1])
            ._lines.filter("split_start = 0")
            .select("line")
            .take(limit)
        )
        rows = [
            (self._files[0].file_no, line_no, row.line)
            for line_no, row in enumerate(first_split, 1)
        ]
        lines = create_small_df(
            self._spark, rows, "file_no BIGINT, line_no BIGINT, line STRING"
        )
        return lines.selectExpr(f"{_POS} AS pos", "line")

    def file_names(self) -> DataFrame:
        return self._listing.select("file_name").distinct()

    def between(self, first: str, last: str) -> TextFiles:
        return self._only(
            [file for file in self._files if first <= file.file_name <= last]
        )

    def without(self, excluded_df: DataFrame) -> TextFiles:
        # Safe to collect: this is a subset of the file listing already held on the driver.
        remaining_names = {
            row.file_name
            for row in self._listing.join(
                excluded_df, "file_name", "left_anti"
            ).collect()
        }
        return self._only(
            [file for file in self._files if file.file_name in remaining_names]
        )

    def with_current_pos(self, df: DataFrame) -> DataFrame:
        file_numbers = broadcast_if_small(
            self._listing.selectExpr("file_name AS text_file", "file_no"),
            len(self._files),
        )
        joined_df = df.join(file_numbers, "text_file", "left").withColumn(
            "line_no", col("pos") % (1 << _LINE_BITS)
        )
        return joined_df.withColumn("pos", expr(f"coalesce({_POS}, pos)")).select(
            df.columns
        )

    def _only(self, files: Sequence[_FileEntry]) -> TextFiles:
        if len(files) == len(self._files):
            return self
        return TextFiles(
            _read_literal_paths(self._spark, [unquote(file.uri) for file in files]),
            files,
        )

    @cached_property
    def _listing(self) -> DataFrame:
        rows = [(file.uri_path, file.file_name, file.file_no) for file in self._files]
        return create_small_df(
            self._spark, rows, "uri_path STRING, file_name STRING, file_no BIGINT"
        )

    def _with_file(self, df: DataFrame) -> DataFrame:
        """Add ``file_name`` and ``file_no`` by URI path, as listings and scans format scheme and host differently."""
        with_uri_path = df.withColumn(
            "uri_path", regexp_replace("path", r"\A[^/]*(//[^/]*)?", "")
        )
        return with_uri_path.join(
            broadcast_if_small(self._listing, len(self._files)), "uri_path", "left"
        )

    @cached_property
    def _with_row_ids(self) -> DataFrame:
        return with_fixed_splits(self._lines).withColumn(
            "row_id", monotonically_increasing_id()
        )

    def _count_by_split(self, *extra_keys: str) -> DataFrame:
        groups = self._with_row_ids.groupBy(*_SPLIT_COLUMNS, *map(expr, extra_keys))
        return groups.agg(
            *named_columns(first_row_id="min(row_id)", n_lines="count(*)")
        )

    def _locate_splits(self, counts: DataFrame) -> DataFrame:
        """Return one row per split with its file, row ID range and line offset within the file."""
        totals = counts.groupBy(*_SPLIT_COLUMNS).agg(
            *named_columns(first_row_id="min(first_row_id)", n_lines="sum(n_lines)")
        )
        offset_expr = "sum(n_lines) OVER (PARTITION BY file_no ORDER BY path, split_start) - n_lines"
        splits = stage(
            self._with_file(totals)
            .withColumn("lines_before", expr(offset_expr))
            .drop("uri_path")
        )
        return broadcast_if_small(splits, splits.count())

    def _number(self, lines: DataFrame) -> DataFrame:
        line_no_expr = """
            IF(row_id - first_row_id BETWEEN 0 AND n_lines - 1,
               lines_before + row_id - first_row_id + 1,
               raise_error(concat(path, ' changed while it was being read')))"""
        numbered_df = lines.join(self._splits, list(_SPLIT_COLUMNS), "left").withColumn(
            "line_no", expr(line_no_expr)
        )
        return numbered_df.withColumn("pos", expr(_POS))


def _read_literal_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files, escaping any glob characters in their paths."""
    return spark.read.text([_GLOB_CHARACTERS.sub(r"\\\g<0>", path) for path in paths])


def _describe_files(
    source: Location, uris: Sequence[str], first_file_no: int
) -> list[_FileEntry]:
    """Build file entries with names relative to ``source``, sorted and numbered by name."""
    prefix = source.absolute_path().rstrip("/") + "/"

    def get_relative_name(uri: str) -> str:
        path = unquote(urlsplit(uri).path)
        return (
            path.removeprefix(prefix)
            if path.startswith(prefix)
            else posixpath.basename(path)
        )

    numbered_files = enumerate(
        sorted((get_relative_name(uri), uri) for uri in uris), first_file_no
    )
    return [
        _FileEntry(uri, urlsplit(uri).path, name, file_no)
        for file_no, (name, uri) in numbered_files
    ]
