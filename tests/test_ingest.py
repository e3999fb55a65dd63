"""Tests for line parsing, strict mode and quarantine. All lines, including the corrupted ones, are synthetic."""

import random

import pytest

from pairplay.errors import MalformedLineError
from pairplay.jobs import JOBS
from pairplay.operators.ingest import (
    ALIAS_FORMAT,
    ARTIST_FORMAT,
    PAIR_FORMAT,
    PLAY_FORMAT,
)
from pairplay.plans.intake import ingestion
from pairplay.sources.location import Location
from pairplay.sources.quarantine import read_quarantine
from pairplay.sources.tables import LINE_SCHEMA
from tests.checks import assert_same_rows, get_reference_rows, collect_sorted
from tests.datasets import make_file_rows, number_lines, make_pair_line, write_folder


def make_expected_pair(first_score=0.5, matched=True, id1=1):
    return id1, 2, [first_score, None, 1.0, None, 1.0, 0.0, 1.0, 1.0, 0.0], matched


# Expected outcome for each line: a parsed row, a rejection reason, or None for a header.
CASES = {
    PAIR_FORMAT: {
        make_pair_line(1, 2): make_expected_pair(),
        make_pair_line("+01", 2, flag="fAlSe,anything,"): make_expected_pair(
            matched=False
        ),
        make_pair_line(-(2**31), 2, " 6.25E-2 "): make_expected_pair(
            0.0625, id1=-(2**31)
        ),
        make_pair_line(1, 2, "NaN"): make_expected_pair(None),
        make_pair_line(1, 2, "2."): make_expected_pair(2.0),
        "id_1,id_2": None,
        make_pair_line(1, 2) + ",id_1": None,
        "": "field_count",
        make_pair_line(1, 2).removesuffix(",TRUE"): "field_count",
        make_pair_line(" 1", 2, "x", "yes"): "bad_integer",
        make_pair_line(2**31, 2): "bad_integer",
        make_pair_line(1, 2, "", "yes"): "bad_score",
        make_pair_line(1, 2, "1e999"): "bad_score",
        make_pair_line(1, 2, "Infinity"): "bad_score",
        make_pair_line(1, 2, flag="1"): "bad_flag",
        make_pair_line(1, 2, flag="true "): "bad_flag",
    },
    PLAY_FORMAT: {
        "1 2 3": (1, 2, 3),
        "+01 2 -3  ": (1, 2, -3),
        "1 2": "field_count",
        "1  2 3": "field_count",
        "1  2": "bad_integer",
        "1 2 3.5": "bad_integer",
        "1 2 3\t": "bad_integer",
    },
    ARTIST_FORMAT: {
        "7\t Name \t": (7, "Name"),
        "+07\tA\tB": (7, "A\tB"),
        "7\t": (7, ""),
        "7\t\x00\u00a0N\x1f": (7, "\u00a0N"),
        "7 Name": "field_count",
        "\tName": "bad_integer",
        " 7\tName": "bad_integer",
    },
    ALIAS_FORMAT: {
        "9\t8": (9, 8),
        "09\t8\tx": (9, 8),
        "": "empty_alias",
        "\t": "empty_alias",
        "9": "field_count",
        "9\t": "bad_integer",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "line_format", CASES, ids=lambda line_format: line_format.table
)
def test_each_line_is_parsed_or_rejected_with_reason(
    spark, configure, line_format, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = CASES[line_format]
    lines = spark.createDataFrame(
        [(pos, None, None, None, line) for pos, line in enumerate(cases)], LINE_SCHEMA
    )
    outcomes = dict.fromkeys(cases)
    outcomes.update(
        {
            row.line: tuple(row[1:])
            for row in line_format.parse(lines, keep=["line"]).collect()
        }
    )
    outcomes.update(
        {row.line: row.reason for row in line_format.rejects(lines).collect()}
    )
    assert outcomes == cases


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    """Write thousands of fuzzed lines per format, each with up to three insertions, deletions or substitutions."""
    rng = random.Random(11)
    fragments = [
        "",
        "",
        "NaN",
        "e400",
        "2147483648",
        *"0019+-..,, \t?eEdfx_\x00\x0b\x7f\u0085\u00a0\u0661",
    ]

    def mutate(line):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = line[:pos] + rng.choice(fragments) + line[pos + rng.randint(0, 1) :]
        return line

    def fuzz_lines(valid_line):
        return [mutate(valid_line) for _ in range(10_000)]

    return write_folder(
        tmp_path_factory.mktemp("damaged"),
        pair_lines=make_file_rows(
            fuzz_lines(make_pair_line(214748364, 22, "6.25E-2"))
            + fuzz_lines(make_pair_line(1, 214748364))
        ),
        play_lines=make_file_rows(fuzz_lines("12 214748364 3")),
        artist_lines=number_lines(fuzz_lines("214748364\tName")),
        alias_lines=number_lines(fuzz_lines("9\t214748364")),
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_pairs",
        "ingest_plays",
        "ingest_artists",
        "ingest_aliases",
        "quarantine_bad_lines",
    ],
)
def test_jobs_match_reference_on_fuzzed_lines(spark, damaged, name):
    assert_same_rows(JOBS[name](spark, damaged), get_reference_rows(name, damaged))


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if "strict" in (job.__kwdefaults__ or {})],
)
def test_strict_jobs_fail_before_writing(spark, awkward, tmp_path, name):
    output_kwargs = (
        {"output": str(tmp_path / "out")}
        if "output" in JOBS[name].__kwdefaults__
        else {}
    )
    with pytest.raises(MalformedLineError):
        JOBS[name](spark, awkward, strict=True, **output_kwargs)
    assert not list(tmp_path.iterdir())


def test_headers_and_empty_aliases_are_not_malformed(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        pair_lines=make_file_rows(["id_1", make_pair_line(1, 2)]),
        alias_lines=number_lines(["", "\t8", "9\t8"]),
    )
    assert ingestion.ingest_pairs(spark, folder, strict=True).count() == 1
    assert ingestion.ingest_aliases(spark, folder, strict=True).count() == 1


def test_strict_error_reports_file_and_line(spark, tmp_path):
    (tmp_path / "plays.txt").write_text("1 2 3\n1 2\n")
    with pytest.raises(
        MalformedLineError,
        match="field_count in play_lines at plays.txt, line 2: '1 2'",
    ):
        ingestion.ingest_plays(spark, str(tmp_path / "plays.txt"), strict=True)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_pairs",
        "ingest_plays",
        "ingest_aliases",
        "sample_pairs",
        "score_stats_report",
    ],
)
def test_rejected_lines_are_quarantined_with_position(spark, awkward, tmp_path, name):
    JOBS[name](spark, awkward, quarantine=str(tmp_path / "bad"))
    quarantined = collect_sorted(
        read_quarantine(Location(spark, tmp_path / "bad")).drop("file_name", "line_no")
    )
    assert_same_rows(
        quarantined,
        [
            row
            for row in get_reference_rows("quarantine_bad_lines", awkward)
            if row[0] == quarantined[0][0]
        ],
    )


def test_quarantine_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        quarantined = ingestion.quarantine_bad_lines(
            spark, awkward, quarantine=str(tmp_path / "bad")
        )
        assert_same_rows(
            quarantined, get_reference_rows("quarantine_bad_lines", awkward)
        )


def test_new_input_file_does_not_duplicate_quarantined_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("b.txt", "a.txt"):
        (tmp_path / "in" / name).write_text("1 2 3\nbroken\n")
        ingestion.ingest_plays(
            spark, str(tmp_path / "in"), quarantine=str(tmp_path / "bad")
        )
    quarantined = read_quarantine(Location(spark, tmp_path / "bad"))
    assert collect_sorted(quarantined.select("file_name", "line_no")) == [
        ("a.txt", 2),
        ("b.txt", 2),
    ]
