"""Round-trip tests for chunked WARC reads and writes. All pages and corrupted files are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc

import duckdb
import pytest

from pairplay.llm import queries, warc
from pairplay.llm.tables import PAGES
from pairplay.llm.warc_format import Chunk, read_records, write_records
from pairplay.session import create_small_df
from pairplay.sources.location import Location
from tests.checks import assert_same_rows, collect_sorted
from tests.llm.corpus import with_conflicting_columns

LONG_PAYLOAD = "<p>語 🎵</p>" * 30_000
RECORD_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ROWS = [
    (7, "http://a.example/", "same"),
    (3, "http://b.example/é", "same"),
    (3, "http://b.example/é", "same"),
    (None, "http://c.example/", "same"),
    (-1, None, None),
    (4, "", ""),
    (5, "http://d.example/a b\r\nPage-ID: 9", RECORD_LIKE_PAYLOAD),
    (6, "http://e.example/", LONG_PAYLOAD),
    (8, "http://f.example/", LONG_PAYLOAD),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_test_archive(spark, folder, rows=ROWS, **options) -> Location:
    pages = create_small_df(spark, rows, PAGES.schema)
    target = Location(spark, folder / "web pages")
    assert warc.archive_pages(
        with_conflicting_columns(pages), target, **options
    ) == len(rows)
    return target


@pytest.mark.parametrize(
    ("least", "holders"),
    [(0, [3, None, 3, 3, None, -1, None, None, 6]), (5, [None] * 8 + [6])],
)
def test_writes_one_record_per_page_and_deduplicates_payloads(
    spark, tmp_path, least, holders
):
    records = warc.describe_records(
        warc.read_chunks(write_test_archive(spark, tmp_path, min_revisit_bytes=least))
    )
    payloads = [(html or "").encode() for _, _, html in ROWS]
    expected = [
        (
            row[0],
            len(payload),
            digest(payload),
            "response" if original_id is None else "revisit",
            original_id,
        )
        for row, payload, original_id in zip(ROWS, payloads, holders, strict=True)
    ]
    assert_same_rows(records.select(records.columns[:5]), expected)
    assert records.select("record_id").distinct().count() == len(ROWS)
    assert records.filter(
        "record_type = 'response' AND digest_ok IS NOT TRUE"
    ).isEmpty()
    assert (
        records.filter("page_id = 5").first().url
        == "http://d.example/a%20b%0D%0APage-ID:%209"
    )


def test_files_conform_to_warc_spec(spark, tmp_path):
    write_test_archive(spark, tmp_path, chunk_bytes=1000)
    rest = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.gz")
    )
    ids, references = set(), set()
    while rest:
        header, rest = rest.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"]
        )
        assert (
            rest.startswith(b"HTTP/1.1 200 OK\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        payload = rest[:length].split(b"\r\n\r\n", 1)[1]
        rest = rest[length + 4 :]
        if fields["WARC-Type"] == "response":
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
            ids.add(fields["WARC-Record-ID"])
        else:
            assert payload == b""
            references.add(fields["WARC-Refers-To"])
    assert len(ids) == 4 and len(references) == 3 and references < ids


def test_chunks_have_running_digest_and_round_trip(spark, tmp_path, at_scale):
    chunks = warc.read_chunks(
        write_test_archive(spark, tmp_path, chunk_bytes=9999), chunk_bytes=50_000
    )
    payload = b""
    page_chunks = (
        chunks.filter(warc.header_value("page-id") == "6").orderBy("chunk_no").collect()
    )
    for row in page_chunks:
        payload += row.chunk
        assert len(row.chunk) <= 50_000 and row.is_last == (row is page_chunks[-1])
        assert (row.bytes_so_far, row.digest_so_far) == (len(payload), digest(payload))
    assert payload == LONG_PAYLOAD.encode()

    copy = Location(spark, tmp_path / "copy")
    assert warc.write_chunks(chunks.orderBy("digest_so_far"), copy) == len(ROWS)
    assert collect_sorted(
        warc.describe_records(warc.read_chunks(copy, 50_000))
    ) == collect_sorted(warc.describe_records(chunks))


@pytest.mark.parametrize("kept", ["chunk_no != 1", "chunk_no < 2"])
def test_missing_chunk_fails_write_without_publishing(spark, tmp_path, kept):
    chunks = warc.read_chunks(write_test_archive(spark, tmp_path)).filter(kept)
    with pytest.raises(Exception, match="in place of chunk|do not add up"):
        warc.write_chunks(chunks, Location(spark, tmp_path / "copy"))
    assert not (tmp_path / "copy").exists()


def test_large_record_streams_with_bounded_memory():
    chunk_data = bytes(1 << 16)
    count = 1600
    buffer = io.BytesIO()
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: {count * len(chunk_data)}\r\n\r\n"
    tracemalloc.start()
    write_records(
        buffer,
        (Chunk("<a>", chunk_no, header, b"", chunk_data) for chunk_no in range(count)),
    )
    sizes = [
        size
        for _, _, size, _ in read_records(
            gzip.GzipFile(fileobj=io.BytesIO(buffer.getvalue())), len(chunk_data)
        )
    ]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes[-1] == count * len(chunk_data) > 20 * peak


@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_rejects_corrupted_archive(content):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(content), 4))


def test_reads_uncompressed_external_archive(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length:2\r\n\r\nhi\r\n\r\n"
    )
    (record,) = warc.describe_records(
        warc.read_chunks(Location(spark, tmp_path))
    ).collect()
    assert record[:5] == (None, 2, digest(b"hi"), "warcinfo", None)


def test_empty_table_writes_no_records(spark, tmp_path):
    assert warc.read_chunks(write_test_archive(spark, tmp_path, [])).collect() == []


def test_archive_job_matches_reference_sql(spark, small):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(queries.archive_pages(spark, small), expected)
