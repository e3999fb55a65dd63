"""Tests for non-default job parameters and the CLI."""

import json

import pytest

from pairplay import cli
from pairplay.jobs import JOBS
from pairplay.plans.linkage import profiles, scoring
from pairplay.plans.music import artists, plays
from tests.checks import assert_same_rows, get_reference_rows, collect_sorted
from tests.datasets import make_file_rows, make_pair_line, write_folder


@pytest.mark.parametrize("index", [-1, 9, 0.5])
def test_rejects_invalid_score_index(spark, tiny, index):
    with pytest.raises(ValueError, match="between 0 and 8"):
        scoring.present_scores(spark, tiny, index=index)
    with pytest.raises(ValueError, match="between 0 and 8"):
        profiles.score_stats_report(spark, tiny, indexes=[0, index])


def test_summary_rounds_half_away_from_zero(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        pair_lines=make_file_rows(
            [make_pair_line(1, 2, "-0.0078125"), make_pair_line(1, 2, "2000.0078125")]
        ),
    )
    (row,) = profiles.score_stats_report(spark, data_dir, indexes=[0, 0]).collect()
    assert (
        row.summary
        == "(count: 2, mean: 1000.000000, stdev: 1000.007813, max: 2000.007813, min: -0.007813)"
    )


def test_detailed_summary_includes_sum_of_squares_and_missing_count(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        pair_lines=make_file_rows(
            [make_pair_line(1, 2, score) for score in ("1", "?", "3", "5")]
        ),
    )
    (row,) = profiles.score_stats_report(
        spark, data_dir, indexes=[0], detailed=True
    ).collect()
    assert row.summary.startswith(
        "stats: (count: 3, mean: 3.0"
    ) and row.summary.endswith(") sum(x^2): 35.0 NaN: 1")


def test_missing_scores_use_custom_fill_value(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, pair_lines=make_file_rows([make_pair_line(1, 2, "NaN")])
    )
    filled_df = scoring.fill_missing_scores(spark, data_dir, fill=-1)
    assert collect_sorted(filled_df) == [(0, [-1, -1, 1, -1, 1, 0, 1, 1, 0], 3)]


@pytest.mark.parametrize(
    ("artist_id", "found", "name"), [(7, True, "One"), (8, True, ""), (9, False, None)]
)
def test_looks_up_single_artist_in_text_file(spark, tmp_path, artist_id, found, name):
    (tmp_path / "names.txt").write_text("7\tOne\n8\t\n9 Broken\n7\tTwo\n")
    result_df = artists.lookup_artists(
        spark, str(tmp_path / "names.txt"), artist_id=artist_id
    )
    assert collect_sorted(result_df) == [(None, artist_id, found, name)]


def test_user_history_filters_by_user_id(spark, awkward):
    expected = [
        row[:4]
        for row in get_reference_rows("attach_names", awkward)
        if row[1] == 2**63 - 1
    ]
    assert expected
    assert_same_rows(plays.user_history(spark, awkward, user_id=2**63 - 1), expected)


def test_cli_prints_json_rows_in_order(spark, tiny, capsys):
    assert cli.main(["preview_pairs", tiny, "--count", "3", "--json"]) == 0
    printed_rows = [
        tuple(json.loads(line).values())
        for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_rows == sorted(get_reference_rows("preview_pairs", tiny))[:3]


def test_cli_reports_missing_source(spark, tmp_path, capsys):
    assert cli.main(["count_linkage_rows", str(tmp_path / "nowhere")]) == 1
    assert "nowhere does not exist" in capsys.readouterr().err


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_text(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert (
        exc_info.value.code == 0
        and JOBS[name].__doc__.split()[0] in capsys.readouterr().out
    )
    assert set(JOBS[name].__kwdefaults__ or {}) <= set(cli.OPTION_HELP)
