"""Read and write WARC archives as a DataFrame with one row per ``record_id`` and ``chunk_no``.

Reads and writes are streamed, so even a multi-gigabyte payload needs only one chunk in memory. Each row
also carries its record's ``warc_head`` and ``http_head``, so records can be selected with a simple filter.
"""

import io
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    expr,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    row_number,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pairplay.functions.expressions import named_columns
from pairplay.llm.batches import Batches, to_record_batch
from pairplay.llm.warc_format import Chunk, field_pattern, read_records, write_records
from pairplay.skew import skew_join
from pairplay.sources import task_files
from pairplay.sources.location import Location
from pairplay.sources.scratch import stage

CHUNK_BYTES = 32 << 10

_READ_CHUNKS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "chunk": pa.binary(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
_COPIES_PER_BATCH = 100_000

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Radix-32 digits and the corresponding RFC 4648 base32 alphabet.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Among pages with the same payload, the first in this sort order stores it.
_PAGE_SORT_KEY = "struct(page_id IS NULL AS lacks_id, page_id, uri)"


def archive_pages(
    pages: DataFrame,
    target: Location,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    date: datetime | None = None,
) -> int:
    """Write one WARC record per ``page_id, url, html`` row to a new directory and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) becomes a response
    record, and the rest, including duplicates of that row, become revisit records. Whitespace and control
    characters in URLs are percent-encoded, and a missing URL becomes ``about:blank``. Empty input produces
    an empty directory.

    Duplicate payloads are dropped before the shuffle, so even a heavily repeated one is shuffled once per task.
    """
    warc_date = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("bigint"), _target_uri(col("url")).alias("uri"), payload
    )
    pages = pages.withColumns(
        {"size": octet_length("payload"), "sha1": F.sha1("payload")}
    )
    dedup_candidates = pages.where(col("size") >= min_revisit_bytes)

    payload_rank = row_number().over(
        Window.partitionBy("sha1").orderBy(expr(_PAGE_SORT_KEY))
    )
    responses = dedup_candidates.withColumn("copy", payload_rank).where("copy = 1")
    if min_revisit_bytes > 0:
        copy_no = row_number().over(
            Window.partitionBy("page_id", "uri", "sha1").orderBy("size")
        )
        responses = responses.union(
            pages.where(col("size") < min_revisit_bytes).withColumn("copy", copy_no)
        )
    records = responses.unionByName(
        _find_revisits(dedup_candidates), allowMissingColumns=True
    )
    return _write_sorted_chunks(
        split_payloads(_with_headers(records, warc_date), chunk_bytes), target
    )


def split_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split ``record_id, warc_head, http_head, payload`` rows into chunks, treating null payloads as empty."""
    records = records.withColumn("payload", coalesce("payload", lit(b"")))
    chunk_no_expr = f"explode(sequence(0L, greatest(octet_length(payload) - 1, 0) DIV {chunk_bytes}))"
    chunk_expr = f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes})"
    return (
        records.withColumn("chunk_no", expr(chunk_no_expr))
        .withColumn("chunk", expr(chunk_expr))
        .select(*Chunk._fields)
    )


def write_chunks(chunks: DataFrame, target: Location) -> int:
    """Write chunks, given in any order, to a new directory of archives and return the record count."""
    rows = chunks.select(*Chunk._fields)
    return _write_sorted_chunks(
        rows.repartition("record_id").sortWithinPartitions("record_id", "chunk_no"),
        target,
    )


def read_chunks(source: Location, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a path as chunks. A corrupt archive fails the job.

    Each row also has its source ``archive``, an ``is_last`` flag for the record's final chunk, and the
    payload's running size (``bytes_so_far``) and base32 SHA-1 (``digest_so_far``) including that chunk.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    archives = source.spark.read.load(source.path, "binaryFile", **options).selectExpr(
        "_metadata.file_path AS uri"
    )
    return archives.mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(_READ_CHUNKS_SCHEMA)
    )


def header_value(name: str, header_col: str | Column = "warc_head") -> Column:
    """Extract a header field by case-insensitive name, returning null if it is missing or empty."""
    return nullif(trim(regexp_extract(header_col, field_pattern(name), 1)), lit(""))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarise ``read_chunks`` output as one row per record, using only final chunks to avoid an aggregation.

    Size and digest are computed from the bytes read, and ``digest_ok`` checks them against the declared
    SHA-1, if any. Revisit records report the declared size and digest of the payload they refer to.
    """
    is_revisit = header_value("WARC-Type") == "revisit"
    declared_digest = nullif(
        regexp_extract(header_value("WARC-Payload-Digest"), "^sha1:([A-Z2-7]{32})$", 1),
        lit(""),
    )
    declared_size = header_value(
        "Content-Length", decode("http_head", "ISO-8859-1")
    ).try_cast("bigint")
    return chunks.where("is_last").select(
        header_value("Page-ID").try_cast("bigint").alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        header_value("WARC-Type").alias("record_type"),
        header_value("Refers-To-Page-ID").try_cast("bigint").alias("refers_to"),
        header_value("WARC-Target-URI").alias("url"),
        "record_id",
        (col("chunk_no") + 1).alias("n_chunks"),
        when(~is_revisit, declared_digest == col("digest_so_far")).alias("digest_ok"),
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return pages with a duplicate payload and the original page (``holder``). ``copy`` numbers duplicate rows."""
    page_counts = stage(
        pages.groupBy("sha1", "size", "page_id", "uri").agg(
            *named_columns(n_rows="count(*)")
        )
    )
    originals = page_counts.groupBy("sha1").agg(
        *named_columns(holder=f"min({_PAGE_SORT_KEY})", n_sharing="sum(n_rows)")
    )
    return (
        skew_join(page_counts, stage(originals.where("n_sharing > 1")), "sha1")
        .withColumn("first_copy", expr(f"IF(holder = {_PAGE_SORT_KEY}, 2, 1)"))
        .where("first_copy <= n_rows")
        .withColumn(
            "start",
            expr(f"explode(sequence(first_copy, n_rows, {_COPIES_PER_BATCH}L))"),
        )
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(start, least(start + {_COPIES_PER_BATCH - 1}, n_rows)))"
            ),
        )
        .select("page_id", "uri", "size", "sha1", "holder", "copy")
    )


def _with_headers(records: DataFrame, warc_date: str) -> DataFrame:
    is_revisit = col("holder").isNotNull()
    http_head = _head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id("holder.page_id", "holder.uri", lit(1))
        ),
        "WARC-Refers-To-Target-URI": col("holder.uri"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("holder.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length("http_head")
        + when(is_revisit, 0).otherwise(col("size")),
    }
    records = records.withColumns(
        {"record_id": _record_id("page_id", "uri", col("copy")), "http_head": http_head}
    )
    warc_head = _head("WARC/1.1", fields).alias("warc_head")
    return records.select(
        "record_id", warc_head, col("http_head").cast("binary"), "payload"
    )


def _head(start_line: str, fields: dict[str, str | Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _record_id(page_id_col: str, uri_col: str, copy_no: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries and revisit references get the same id."""
    digest = md5(
        concat_ws(
            " ",
            "sha1",
            copy_no.cast("string"),
            uri_col,
            col(page_id_col).cast("string"),
        )
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to base32, mapping each group of ten hex digits to eight characters."""
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*groups), _DIGITS, _BASE32)


def _target_uri(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"
    encoded_chars = transform(
        split(url, ""),
        lambda char: when(char.rlike(unsafe_pattern), _percent_encode(char)).otherwise(
            char
        ),
    )
    return (
        when(url.rlike(unsafe_pattern), array_join(encoded_chars, ""))
        .when(url != "", url)
        .otherwise("about:blank")
    )


def _percent_encode(character: Column) -> Column:
    return concat(lit("%"), F.hex(character))


def _write_sorted_chunks(chunks: DataFrame, target: Location) -> int:
    """Write one archive per partition. Each record's chunks must be contiguous and ordered within a partition."""
    with target.publishing() as staging_dir:
        staging_dir.make_folder()
        record_counts = chunks.mapInArrow(
            partial(_write_archive, staging_dir.uri()), "n_records BIGINT"
        )
        return record_counts.agg(F.sum("n_records")).first()[0] or 0


def _write_archive(folder_uri: str, batches: Batches) -> Batches:
    sub_batches = (
        sub_batch
        for batch in batches
        for sub_batch in pa.table(batch).to_batches(max_chunksize=128)
    )
    chunks = (
        Chunk(**row) for sub_batch in sub_batches for row in sub_batch.to_pylist()
    )
    if first_chunk := next(chunks, None):
        with task_files.creating(
            folder_uri, f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
        ) as stream:
            n_records = write_records(stream, chain([first_chunk], chunks))
        yield pa.record_batch({"n_records": [n_records]})


def _read_archives(chunk_bytes: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        for chunk, *progress in _read_archive(uri, chunk_bytes):
            rows.append((uri, *chunk, *progress))
            buffered_bytes += (
                len(chunk.chunk) + len(chunk.warc_head) + len(chunk.http_head)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield to_record_batch(rows, _READ_CHUNKS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield to_record_batch(rows, _READ_CHUNKS_SCHEMA)


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[tuple[Chunk, bool, int, str]]:
    with task_files.open_input_file(uri) as file:
        stream = pa.CompressedInputStream(file, "gzip") if uri.endswith(".gz") else file
        yield from read_records(io.BufferedReader(stream, 1 << 18), chunk_bytes)
