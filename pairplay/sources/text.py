"""Read text files as a stream and write lines to text files."""

import codecs
import posixpath
import shutil
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from pairplay.sources import task_files
from pairplay.sources.location import Location

# The source file's modification time in UTC, regardless of the session time zone.
FILE_TIME = "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970-01-01')"

# File extensions that Spark treats as compressed or still being copied.
_RESERVED_SUFFIXES = "bz2|deflate|gz|gzip|lz4|snappy|zst|zstd|_COPYING_"

# File systems limit name length, so encoded names longer than this are split across subfolders.
_MAX_NAME_LENGTH = 240
_CONTINUATION_MARKER = "~/~"


def stream_text_lines(reader: DataStreamReader, folder: Location) -> DataFrame:
    """Stream lines from incoming text files, for jobs that need no positions: ``pos`` and ``line_no`` are null."""
    return reader.text(folder.path, recursiveFileLookup=True).selectExpr(
        "bigint(NULL) AS pos",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        f"{FILE_TIME} AS file_time",
        "bigint(NULL) AS line_no",
        "value AS line",
    )


def write_text_files(lines: DataFrame, folder: Location) -> None:
    """Write ``pos, file_name, line`` rows to a new folder, with one UTF-8 file per name, ordered by ``pos``.

    Sorting and writing are distributed across all tasks, even for a single large file. A second pass renames
    the part files, concatenating them where a file spans several partitions. Names that Spark would skip or
    misread, or that a file system might reject, are encoded; see ``decode_file_name``.
    """
    with folder.publishing() as staging_dir:
        temp_dir = staging_dir.make_own_folder("_parts")
        parts_dir = temp_dir / "parts"
        (
            lines.selectExpr("sha(file_name) AS file", "pos", "line")
            .repartitionByRange("file", "pos")
            .sortWithinPartitions("file", "pos")
            .drop("pos")
            .write.partitionBy("file")
            .option("compression", "none")
            .option("maxRecordsPerFile", 0)
            .text(parts_dir.path)
        )
        parallelism = folder.spark.sparkContext.defaultParallelism
        files = (
            lines.select("file_name").distinct().repartition(parallelism, "file_name")
        )
        files = files.selectExpr(
            "sha(file_name) AS file", f"{_encode_file_name('file_name')} AS name"
        )
        files.mapInArrow(
            partial(_assemble_files, parts_dir.uri(), staging_dir.uri()), "name STRING"
        ).count()
        temp_dir.withdraw()


def _assemble_files(
    parts_uri: str, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, parts_dir = FileSystem.from_uri(parts_uri)
    output_dir = FileSystem.from_uri(folder_uri)[1]
    for batch in batches:
        for name_hash, name in zip(
            batch["file"].to_pylist(), batch["name"].to_pylist()
        ):
            entries = fs.get_file_info(FileSelector(f"{parts_dir}/file={name_hash}"))
            entries = [
                entry for entry in entries if entry.base_name.startswith("part-")
            ]
            parts = [
                entry.path
                for entry in sorted(
                    entries, key=lambda entry: int(entry.base_name.split("-")[1])
                )
            ]
            if not parts:
                # A previous attempt of this task already renamed the only part file.
                continue
            fs.create_dir(posixpath.dirname(f"{output_dir}/{name}"))
            with fs.open_input_file(parts[0]) as first_part:
                has_bom = first_part.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            if len(parts) == 1 and not has_bom:
                fs.move(parts[0], f"{output_dir}/{name}")
                continue
            with task_files.creating(folder_uri, name) as output_file:
                # Readers strip a leading byte order mark, so add an extra one if the first line starts with one.
                output_file.write(codecs.BOM_UTF8 if has_bom else b"")
                for path in parts:
                    with fs.open_input_file(path) as part:
                        shutil.copyfileobj(part, output_file)
        yield batch.select(["name"])


def _encode_file_name(name_expr: str) -> str:
    encoded = f"replace(url_encode({name_expr}), '*', '%2A')"
    encoded = rf"regexp_replace({encoded}, r'\A\.|(?i)\.(?=(?:{_RESERVED_SUFFIXES})\z)', '%2E')"
    encoded = rf"regexp_replace({encoded}, r'\A_', '%5F')"
    return f"regexp_replace({encoded}, '.{{{_MAX_NAME_LENGTH}}}(?=.)', '$0{_CONTINUATION_MARKER}')"


def decode_file_name(path_expr: str) -> str:
    """Return a SQL expression that decodes a relative path from ``write_text_files`` to the original file name."""
    return f"url_decode(replace({path_expr}, '{_CONTINUATION_MARKER}', ''))"


def publish_text_lines(lines: DataFrame, folder: Location) -> DataFrame:
    """Publish a single string column as a new folder of text files, and read it back as a ``line`` column."""
    with folder.publishing() as staging_dir:
        lines.write.text(staging_dir.path)
    return folder.spark.read.text(folder.path).toDF("line")
