"""Read incoming files as a stream and run the streaming query that consumes them."""

import hashlib
import math
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from pairplay.operators.ingest import LineFormat
from pairplay.session import changed_settings, run_concurrently
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.lines import ORIGIN_COLUMNS, TextFiles
from pairplay.sources.location import Location
from pairplay.sources.scratch import resolve_output_location, short_lived_stages
from pairplay.sources.tables import Input, is_parquet, is_partitioned
from pairplay.sources.text import stream_text_lines

# Takes a micro-batch and its batch id and writes the result. Must be idempotent, since batches can be replayed.
Sink = Callable[[DataFrame, int], None]

# Split a backlog into roughly this many batches, so that an interruption loses only part of the work.
_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000

# By default Spark silently ignores a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

_BYTES_PER_REPLAYED_FILE = 256 << 10


class Feed:
    """A streaming source for one input table, together with the job's output folder."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        table: Input,
        output: str | None,
        poll_seconds: int | None,
        file_format: str | None,
    ):
        if file_format not in (None, "text", "parquet"):
            raise ValueError(
                f"the file format must be text or parquet, not {file_format!r}"
            )
        self.folder = resolve_output_location(spark, output)
        self._spark = spark
        self._table = table
        self._poll_seconds = poll_seconds
        self._inbox = table.locate(Location(spark, source))
        self._is_text = (file_format or self._detect_format()) == "text"
        if self._inbox.is_file():
            self._inbox = self._replay(self._inbox)
            self._is_text = False

    def rows(self) -> DataFrame:
        """Return the streaming DataFrame. Text lines have a null ``pos`` here; ``run`` assigns positions."""
        if self._is_text:
            return stream_text_lines(self._reader(), self._inbox)
        reader = self._reader().schema(self._table.schema)
        return reader.parquet(
            self._inbox.path, recursiveFileLookup=not is_partitioned(self._inbox)
        )

    def appending(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> Sink:
        """Return a sink that appends ``transform(batch)`` to the Parquet table ``name``, one subfolder per batch id."""
        (self.folder / name).make_folder()

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            batch_dir = self.folder / name / f"batch-{batch_id:010d}"
            if not batch_dir.exists():
                batch_dir.publish_parquet(transform(batch))

        return append_batch

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read all rows of a table written by an ``appending`` sink."""
        return self._spark.read.schema(schema).parquet(
            (self.folder / name).path, recursiveFileLookup=True
        )

    def quarantining(self, line_format: LineFormat) -> Sink:
        """Return a sink that appends rejected lines to the ``quarantine`` table."""
        return self.appending(f"quarantine/{line_format.table}", line_format.rejects)

    def upserting(
        self, table: KeyedTable, transform: Callable[[DataFrame], DataFrame]
    ) -> Sink:
        """Return a sink that upserts ``transform(batch)``, using the batch id as the table version."""
        return lambda batch, batch_id: table.upsert(transform(batch), version=batch_id)

    def run(self, name: str, *sinks: Sink) -> None:
        """Write each micro-batch to all sinks concurrently. ``name`` identifies the result and its checkpoint.

        Text input is streamed as file paths, and each batch's files are then numbered and read.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_stages(self._spark):
                rows = (
                    self._numbered_lines(batch, f"{name}-{batch_id}")
                    if self._is_text
                    else batch
                )
                run_concurrently(
                    self._spark, [partial(sink, rows, batch_id) for sink in sinks]
                )

        self.run_query(
            name,
            (self._files() if self._is_text else self.rows()).writeStream.foreachBatch(
                write_batch
            ),
        )

    def run_query(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run the query that maintains the result ``name`` until it terminates. ``settings`` apply to it only."""
        result = self.folder / name
        checkpoint = self.folder / "checkpoints" / name
        if result.names("[^_.]*") and not checkpoint.exists():
            raise FileExistsError(
                f"{result} exists without a checkpoint that tells which input it holds"
            )
        trigger = (
            {"processingTime": f"{self._poll_seconds} seconds"}
            if self._poll_seconds
            else {"availableNow": True}
        )
        # A query copies the session config when it starts, so the overrides can be reverted right afterwards.
        with changed_settings(self._spark, settings or {}):
            query = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _detect_format(self) -> str:
        """Infer the format from the existing files. A polling job blocks until the first file arrives."""
        while self._poll_seconds and not (
            self._inbox.is_file() or self._inbox.any_file()
        ):
            time.sleep(self._poll_seconds)
        return "parquet" if is_parquet(self._inbox) else "text"

    def _reader(self) -> DataStreamReader:
        files_per_batch = _MAX_FILES_PER_BATCH
        if not self._poll_seconds:
            n_files = self._spark.read.load(
                self._inbox.path, "binaryFile", recursiveFileLookup=True
            ).count()
            files_per_batch = min(
                max(math.ceil(n_files / _BACKLOG_BATCHES), 1), files_per_batch
            )
        return self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )

    def _files(self) -> DataFrame:
        schema = (
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        files = self._reader().load(
            self._inbox.path, "binaryFile", schema, recursiveFileLookup=True
        )
        # Column pruning only skips reading the file content if the projection comes before ``foreachBatch``.
        return files.select("path")

    def _numbered_lines(self, files: DataFrame, batch_key: str) -> DataFrame:
        paths = [row.path for row in files.collect()]
        return TextFiles.among(
            self._inbox, paths, self._first_file_no(batch_key, len(paths))
        ).read(*ORIGIN_COLUMNS)

    def _first_file_no(self, batch_key: str, n_files: int) -> int:
        """Reserve a range of file numbers to keep ``pos`` unique, and return its start. Idempotent per batch key."""
        ranges_dir = self.folder / "file_numbers" / self._table.name
        if not ranges_dir.names(f"*.{batch_key}"):
            start = max(
                (int(entry.split(".")[1]) for entry in ranges_dir.names("[0-9]*")),
                default=0,
            )
            (ranges_dir / f"{start}.{start + n_files}.{batch_key}").make_folder()
        return int(ranges_dir.names(f"*.{batch_key}")[0].split(".")[0])

    def _replay(self, file: Location) -> Location:
        """Split a single-file source into Parquet files once, since a micro-batch cannot read part of a file."""
        replay_dir = self.folder / "replayed" / self._table.name
        name = hashlib.sha1(file.uri().encode()).hexdigest()
        fingerprint = f"{file.uri()}\t{file.size()}\t{file.modified()}\n"
        if (replay_dir / name).exists():
            if (replay_dir / name / "_source").read_text() != fingerprint:
                raise FileExistsError(
                    f"{file} has changed since {self.folder} took it in"
                )
            return replay_dir

        if self._is_text:
            rows = TextFiles.at(file, self._first_file_no(name, 1)).read(
                *ORIGIN_COLUMNS
            )
        else:
            rows = file.read_parquet(self._table.schema)
        parallelism = self._spark.sparkContext.defaultParallelism
        files_per_batch = min(
            1 + file.size() // _BACKLOG_BATCHES // _BYTES_PER_REPLAYED_FILE, parallelism
        )
        rows_per_file = math.ceil(rows.count() / _BACKLOG_BATCHES / files_per_batch)
        with (replay_dir / name).publishing() as staging_dir:
            rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir.path
            )
            (staging_dir / "_source").write_text(fingerprint)
        return replay_dir
