"""Shared helpers for reading raw inputs, quarantining malformed lines and loading new files exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from pairplay.functions.expressions import named_columns
from pairplay.operators.ingest import PAIR_FORMAT, LineFormat
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.lines import LineSource, LineTable, open_lines
from pairplay.sources.location import Location
from pairplay.sources.quarantine import add_to_quarantine
from pairplay.sources.scratch import short_lived_stages, stage
from pairplay.sources.tables import INPUTS


@dataclass(frozen=True)
class RawInput:
    """A source of raw lines and the format used to parse them."""

    format: LineFormat
    lines: LineSource

    @classmethod
    def open(
        cls, spark: SparkSession, source: str, line_format: LineFormat
    ) -> RawInput:
        """Open the input at ``source``: a data directory, Parquet table, text file or directory of text files."""
        return cls(
            line_format,
            open_lines(INPUTS[line_format.table].locate(Location(spark, source))),
        )

    @classmethod
    def in_folder(cls, data_dir: Location, line_format: LineFormat) -> RawInput:
        """Open an input that must exist under its table name in the data directory."""
        return cls(line_format, open_lines(INPUTS[line_format.table].require(data_dir)))

    def rows(self, *metadata_cols: str) -> DataFrame:
        """Parse well-formed lines into typed rows, prepending the requested metadata columns, such as ``pos``."""
        return self.format.parse(self.lines.read(*metadata_cols), metadata_cols)

    def faulty(self) -> DataFrame:
        """Return the unparseable lines, including headers, with their source metadata."""
        return self.lines.find(f"{self.format.fault} IS NOT NULL")

    def stored_faulty(self) -> RawInput:
        """Materialize the unparseable lines so they can be validated and counted without rescanning the source."""
        return RawInput(self.format, LineTable(stage(self.faulty())))


def read_pairs(spark: SparkSession, source: str, *metadata_cols: str) -> DataFrame:
    """Read the well-formed pairs from the linkage input, prepending the requested metadata columns."""
    return RawInput.open(spark, source, PAIR_FORMAT).rows(*metadata_cols)


def handle_malformed_lines(
    *inputs: RawInput, strict: bool, quarantine: Location | str | None
) -> None:
    """Fail on any malformed line if ``strict``; write rejected lines to ``quarantine`` if it is set."""
    if strict:
        inputs = tuple(raw.stored_faulty() for raw in inputs)
        for raw in inputs:
            raw.format.require_well_formed(raw.faulty())
    if quarantine:
        rejects = reduce(
            DataFrame.union, (raw.format.rejects(raw.faulty()) for raw in inputs)
        )
        add_to_quarantine(rejects, Location(rejects.sparkSession, quarantine))


class NewFiles:
    """Input files not yet loaded into the target table, range-partitioned by name into up to ``loads`` batches."""

    def __init__(
        self, source: str, line_format: LineFormat, target: KeyedTable, loads: int = 1
    ):
        if loads < 1:
            raise ValueError(f"loads must be positive, not {loads}")
        self._target = target
        self._applied = target.applied_files()
        self.input = RawInput.open(target.folder.spark, source, line_format)
        self._names = stage(
            self.input.lines.file_names().join(self._applied, "file_name", "left_anti")
        )
        batches = (
            self._names.repartitionByRange(loads, "file_name")
            .groupBy(spark_partition_id())
            .agg(
                *named_columns(
                    first="min(file_name)",
                    last="max(file_name)",
                    unnamed="count_if(file_name IS NULL)",
                )
            )
            .collect()
        )
        if any(batch.unnamed for batch in batches):
            raise ValueError(
                f"{source} has lines without a file_name, which cannot be loaded once only"
            )
        self._ranges = sorted((batch.first, batch.last) for batch in batches)

    def __bool__(self) -> bool:
        return bool(self._ranges)

    def together(self) -> RawInput:
        """Return all new files as one input, pruning other files and row groups. Requires at least one new file."""
        lines = self.input.lines.between(self._ranges[0][0], self._ranges[-1][1])
        return RawInput(self.input.format, lines.without(self._applied))

    def load(
        self, transform: Callable[[DataFrame], DataFrame], *metadata_cols: str
    ) -> None:
        """Apply ``transform`` to each batch of parsed rows and upsert the result, recording the batch's files with it.

        Rows include the requested metadata columns. The input is parsed only once, even for multiple batches.
        """
        with short_lived_stages(self._target.folder.spark):
            for (first_file, last_file), batch in zip(
                self._ranges, self._rows_by_load(metadata_cols)
            ):
                self._target.upsert(
                    transform(batch),
                    files=self._names.filter(
                        col("file_name").between(first_file, last_file)
                    ),
                )

    def _rows_by_load(self, metadata_cols: Sequence[str]) -> list[DataFrame]:
        if len(self._ranges) <= 1:
            return [self.together().rows(*metadata_cols)] if self else []
        batch_id_col = sum(
            (col("file_name") >= first_file).cast("int")
            for first_file, _ in self._ranges[1:]
        )
        rows = self.together().rows(*dict.fromkeys([*metadata_cols, "file_name"]))
        staged = stage(rows.withColumn("load", batch_id_col), partition_by=["load"])
        return [
            staged.filter(f"load = {batch_id}").drop("load")
            for batch_id in range(len(self._ranges))
        ]
