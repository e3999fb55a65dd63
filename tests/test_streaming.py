"""Tests that streaming jobs ingest each file exactly once, regardless of arrival order or interruptions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from itertools import product

import pytest

from pairplay.jobs import JOBS
from pairplay.sources.location import Location
from pairplay.sources.quarantine import read_quarantine
from tests.checks import assert_same_rows, get_reference_rows
from tests.datasets import (
    EDGE_CASE_FILE_NAMES,
    make_edge_case_tables,
    make_pair_line,
    write_folder,
    write_table,
)

STREAMED_TABLES = {
    "stream_ingest_pairs": "pair_lines",
    "stream_score_profile": "pair_lines",
    "stream_training_table": "play_lines",
    "stream_daily_artist_plays": "play_lines",
    "stream_alias_map": "alias_lines",
    "stream_recommend_requests": "lookup_requests",
}


class Deliveries:
    """Simulate out-of-order arrival by splitting one edge-case table into four files, newest rows first."""

    def __init__(self, data_dir, table):
        tables = make_edge_case_tables()
        rows = tables.pop(table)
        rows = rows[::-1] if table == "lookup_requests" else sorted(rows, reverse=True)
        rows_per_file = len(rows) // 4 + 1
        self._files = {
            data_dir
            / table
            / f"{i}.parquet": rows[i * rows_per_file : (i + 1) * rows_per_file]
            for i in range(4)
        }
        self._table = table
        self.folder = write_folder(data_dir, **tables)

    def deliver(self, *file_indexes):
        for index, (file, rows) in enumerate(self._files.items()):
            if index in file_indexes:
                write_table(file, self._table, rows)


@pytest.mark.parametrize("name", ["stream_ingest_pairs", "stream_training_table"])
def test_streams_quarantine_malformed_lines_once(spark, awkward, tmp_path, name):
    for _ in range(2):
        JOBS[name](spark, awkward, output=str(tmp_path))
    quarantined_df = read_quarantine(Location(spark, tmp_path / "quarantine")).drop(
        "file_name", "line_no"
    )
    malformed_rows = get_reference_rows("quarantine_bad_lines", awkward)
    assert_same_rows(
        quarantined_df,
        [row for row in malformed_rows if row[0] == STREAMED_TABLES[name]],
    )


def test_profile_is_published_after_each_micro_batch(spark, tiny, tmp_path):
    JOBS["stream_score_profile"](spark, tiny, output=str(tmp_path))
    versions = sorted(tmp_path.glob("profile/[0-9]*/rows"))
    score_counts = [
        spark.read.parquet(str(version)).groupBy().sum("n_present").first()[0]
        for version in versions
    ]
    assert (
        len(score_counts) == 3 and score_counts[0] < score_counts[1] < score_counts[2]
    )


def test_streamed_text_files_are_dated_by_utc_mtime(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    (tmp_path / "in").mkdir()
    for name, month in (("new.txt", 9), ("very late.txt", 3)):
        (tmp_path / "in" / name).write_text("1 7 2\n2 7 3\nbroken\n")
        mtime = datetime(2024, month, 1, 23, tzinfo=timezone.utc).timestamp()
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        daily_plays_df = JOBS["stream_daily_artist_plays"](
            spark, str(tmp_path / "in"), output=str(tmp_path / "out")
        )
    assert_same_rows(
        daily_plays_df, [(date(2024, month, 1), 7, 2, 5) for month in (3, 9)]
    )


def test_single_text_file_is_replayed_in_line_order(spark, tmp_path):
    (tmp_path / "artist_alias.txt").write_text("9\t8\n3\t2\n9\t7\n")
    assert_same_rows(
        JOBS["stream_alias_map"](spark, str(tmp_path)), [(9, 7, 3), (3, 2, 2)]
    )


def test_streamed_text_positions_are_unique(spark, tmp_path):
    file_names = [name for name in EDGE_CASE_FILE_NAMES if name[0] not in "_.eh"]
    (tmp_path / "in").mkdir()
    for batch_files in (file_names[2:], file_names[:2]):
        for name in batch_files:
            (tmp_path / "in" / name).write_text(
                f"id_1\n{make_pair_line(1, 2)}\nbroken on purpose\n{make_pair_line(1, 2)}\n"
            )
        pairs_df = JOBS["stream_ingest_pairs"](
            spark, str(tmp_path / "in"), output=str(tmp_path / "out")
        )
    quarantined_df = read_quarantine(Location(spark, tmp_path / "out/quarantine"))
    positions = (
        pairs_df.select("file_name", "pos")
        .union(quarantined_df.select("file_name", "pos"))
        .collect()
    )
    assert sorted((name, pos % 2**40) for name, pos in positions) == sorted(
        product(file_names, (2, 3, 4))
    )
    assert len({pos for _, pos in positions}) == len(positions) and len(
        {pos >> 40 for _, pos in positions}
    ) == len(file_names)


def test_streamed_alias_conflicts_resolve_to_last_file_by_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in (("b", "9\t8\n"), ("empty", ""), ("a", "3\t1\n3\t2\n9\t7\n")):
        (tmp_path / "in" / name).write_text(text)
        result_df = JOBS["stream_alias_map"](
            spark, str(tmp_path / "in"), output=str(tmp_path / "out")
        )
    assert_same_rows(result_df.drop("pos"), [(9, 8), (3, 2)])


def test_streaming_and_batch_jobs_read_subdirectories_recursively(spark, tmp_path):
    write_table(tmp_path / "march/1/0.parquet", "alias_lines", [(5, "9\t8")])
    write_table(tmp_path / "april/0.parquet", "alias_lines", [(4, "9\t7"), (6, "3\t2")])
    for name in ("stream_alias_map", "resolve_aliases"):
        assert_same_rows(JOBS[name](spark, str(tmp_path)).drop("pos"), [(9, 8), (3, 2)])


def test_reads_table_partitioned_by_file_name(spark, tiny, tmp_path):
    spark.read.parquet(f"{tiny}/pair_lines.parquet").write.partitionBy(
        "file_name"
    ).parquet(f"{tmp_path}/lines")
    for name in ("stream_ingest_pairs", "profile_by_file"):
        assert_same_rows(
            JOBS[name](spark, f"{tmp_path}/lines"), get_reference_rows(name, tiny)
        )


@pytest.mark.parametrize(
    ("suffix", "file_format"), [("parquet", None), ("txt", None), ("txt", "text")]
)
def test_polling_job_starts_on_empty_directory_and_runs_until_stopped(
    spark, tmp_path, suffix, file_format
):
    (tmp_path / "in").mkdir()

    def write_batch_and_await_commit(batch_id, rows):
        file = tmp_path / f"{batch_id}.{suffix}"
        if suffix == "parquet":
            write_table(file, "alias_lines", rows)
        else:
            file.write_text("\n".join(line for _, line in rows))
        file.rename(tmp_path / "in" / file.name)
        deadline = time.monotonic() + 60
        while not (tmp_path / f"out/checkpoints/alias_map/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        options = {
            "output": f"{tmp_path}/out",
            "poll_seconds": 1,
            "file_format": file_format,
        }
        job_future = pool.submit(
            JOBS["stream_alias_map"], spark, f"{tmp_path}/in", **options
        )
        try:
            time.sleep(0.5)
            write_batch_and_await_commit(0, [(5, "9\t8")])
            write_batch_and_await_commit(1, [(4, "9\t7"), (6, "3\t2")])
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_same_rows(
            job_future.result().drop("pos"),
            [(9, 8 if suffix == "parquet" else 7), (3, 2)],
        )
