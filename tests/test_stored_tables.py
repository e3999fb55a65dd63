"""Tests that persisted results stay correct after interruptions, reruns and late-arriving files."""

import json
import os

import pytest

from pairplay import limits
from pairplay.errors import ReconciliationError
from pairplay.operators import clusters, listening, profiling
from pairplay.plans.linkage import matching, profiles
from pairplay.plans.music import plays
from pairplay.sources import keyed_table
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.location import Location
from tests.checks import assert_same_rows, collect_sorted
from tests.datasets import (
    EDGE_CASE_FILE_NAMES,
    make_edge_case_tables,
    make_file_rows,
    make_pair_line,
    write_folder,
)

INCREMENTAL_JOBS = [
    profiles.merge_profiles,
    matching.upsert_latest_pairs,
    matching.update_match_clusters,
    plays.merge_new_plays,
]


@pytest.fixture(scope="module")
def first_delivery(tmp_path_factory):
    """Write the edge-case dataset with only every second pair and play file, simulating an initial load."""
    tables = make_edge_case_tables()
    for name in ("pair_lines", "play_lines"):
        tables[name] = [
            row for row in tables[name] if row[1] in EDGE_CASE_FILE_NAMES[1::2]
        ]
    return write_folder(tmp_path_factory.mktemp("first_delivery"), **tables)


def test_profile_is_published_in_score_index_order(spark, tmp_path):
    data_dir = write_folder(
        tmp_path / "in",
        pair_lines=make_file_rows(
            [make_pair_line(1, 2, score) for score in ("1", "?", "3", "5")]
        ),
    )
    profiles.profile_linkage_files(spark, data_dir, output=str(tmp_path / "out"))
    profile = json.loads((tmp_path / "out/profile.json").read_text())
    assert [entry["missing"] for entry in profile] == [1, 4, 0, 4, 0, 0, 0, 0, 0]
    assert profile[:2] == [
        {
            "stats": {"count": 3, "mean": 3, "sum": 9, "max": 5, "min": 1},
            "sumSquares": 35,
            "missing": 1,
        },
        {
            "stats": {"count": 0, "mean": None, "sum": 0, "max": None, "min": None},
            "sumSquares": 0,
            "missing": 4,
        },
    ]


def test_profile_is_not_published_when_reconciliation_fails(
    spark, tiny, tmp_path, monkeypatch
):
    original_profile = profiling.profile
    monkeypatch.setattr(
        profiling,
        "profile",
        lambda pairs_df: original_profile(pairs_df.filter("NOT matched")),
    )
    with pytest.raises(ReconciliationError):
        profiles.profile_linkage_files(spark, tiny, output=str(tmp_path))
    assert not (tmp_path / "profile.json").exists()


@pytest.mark.parametrize("offset", [0, 10**9])
def test_merge_profiles_skips_processed_files_and_preserves_precision(
    spark, tmp_path, offset
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "b.csv").write_text(
        "\n".join(
            make_pair_line(1, 2, score) for score in (offset + 1, "?", offset + 3)
        )
    )
    profiles.merge_profiles(spark, str(input_dir), output=output_dir)

    (input_dir / "b.csv").write_text(make_pair_line(1, 2, 777))
    (input_dir / "a [1].csv").write_text(make_pair_line(1, 2, offset + 5))
    for _ in range(2):
        stats = (
            profiles.merge_profiles(spark, str(input_dir), output=output_dir)
            .filter("score_index = 0")
            .first()
        )
        assert (stats.n_present, stats.n_missing, stats.mean, stats.n_files) == (
            3,
            1,
            offset + 3,
            2,
        )
        assert stats.sum_squares == pytest.approx(
            sum((offset + score) ** 2 for score in (1, 3, 5))
        )
        assert stats.stdev == pytest.approx(1.632993, abs=1e-6)


@pytest.mark.parametrize("job", [*INCREMENTAL_JOBS, plays.approx_artist_listeners])
def test_ingests_new_part_file_in_existing_subdirectory(spark, tmp_path, job):
    data_dir = write_folder(tmp_path / "in", play_counts=[], alias_lines=[])
    results = []
    for part in range(2):
        for name, line in (
            ("linkage", make_pair_line(part, part + 1)),
            ("user_artist_data.txt", f"{part} 7 2"),
        ):
            (tmp_path / "in" / name / "sender").mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name / f"sender/part-0000{part}").write_text(line)
        results.append(
            collect_sorted(job(spark, data_dir, output=str(tmp_path / "out")))
        )
    assert results[0] != results[1]
    assert_same_rows(job(spark, data_dir), results[1])


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_upsert_breaks_mtime_ties_by_file_name_regardless_of_arrival_order(
    spark, tmp_path, order
):
    (tmp_path / "in").mkdir()
    for name in order:
        (tmp_path / "in" / name).write_text(
            {"a": f"id_1\n{make_pair_line(1, 2, 0.1)}", "b": make_pair_line(1, 2, 0.9)}[
                name
            ]
        )
        os.utime(tmp_path / "in" / name, (100, 100))
        (latest_pair,) = matching.upsert_latest_pairs(
            spark, str(tmp_path / "in"), output=str(tmp_path / "out")
        ).collect()
    assert (latest_pair.scores[0], latest_pair.pos) == (0.9, (1 << 40) + 1)


def test_cluster_update_materializes_results_and_processes_only_new_links(
    spark, tmp_path, at_scale, monkeypatch
):
    original_linked_records = clusters.linked_records
    link_counts = []
    monkeypatch.setattr(
        clusters,
        "linked_records",
        lambda links_df: link_counts.append(links_df.count())
        or original_linked_records(links_df),
    )
    (tmp_path / "in").mkdir()
    for name, links in {
        "a": [(1, 2), (3, 4), (5, 6)],
        "b": [(2, 3), (5, 6)],
        "c": None,
    }.items():
        if links:
            (tmp_path / "in" / name).write_text(
                "\n".join(make_pair_line(*link) for link in links)
            )
        result_df = matching.update_match_clusters(
            spark, str(tmp_path / "in"), output=str(tmp_path / "out")
        )
    expected = [(record_id, 1, 4) for record_id in range(1, 5)] + [(5, 5, 2), (6, 5, 2)]
    assert (
        link_counts == [3, 1]
        and collect_sorted(spark.read.parquet(*result_df.inputFiles())) == expected
    )


def open_totals_table(spark, path):
    return KeyedTable(
        Location(spark, path),
        listening.TOTALS_SCHEMA,
        listening.TOTALS_KEY,
        listening.sum_plays,
    )


@pytest.mark.parametrize(
    ("swept_bytes", "homes"), [(0, {1, 2}), (limits.SWEPT_BYTES, {2})]
)
def test_upsert_rewrites_only_small_files_and_files_with_matching_keys(
    spark, tmp_path, monkeypatch, swept_bytes, homes
):
    monkeypatch.setattr(limits, "SWEPT_BYTES", swept_bytes)
    monkeypatch.setattr(keyed_table, "_VERSIONS_KEPT", 1)
    table = open_totals_table(spark, tmp_path)
    for user_ids in (range(0, 100), range(100, 200), range(0, 10)):
        ids_df = spark.range(user_ids.start, user_ids.stop, numPartitions=1)
        table.upsert(
            ids_df.selectExpr("id AS user_id", "id AS artist_id", "1L AS plays")
        )
    files = table.read().inputFiles()
    assert (
        {int(file.split("/")[-3]) for file in files}
        == set(map(int, table.versions()))
        == homes
    )
    assert tuple(
        spark.read.parquet(*files).selectExpr("count(*)", "sum(plays)").first()
    ) == (200, 210)


def test_retention_removes_only_superseded_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_VERSIONS_KEPT", 2)
    for num_upserts in (1, 4):
        table = open_totals_table(spark, tmp_path)
        for _ in range(num_upserts):
            table.upsert(
                spark.sql("SELECT 1L AS user_id, 2L AS artist_id, 1L AS plays")
            )
    assert [int(version) for version in table.versions()] == [0, 3, 4]
    assert collect_sorted(table.read()) == [(1, 2, 5)]
    with pytest.raises(PermissionError):
        (table.folder / table.versions()[0]).withdraw()
