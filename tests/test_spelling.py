"""Tests for fuzzy matching of names within an edit distance of one. All names are synthetic."""

from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairplay import limits
from pairplay.functions.spelling import wildcard_pattern_hashes
from pairplay.operators import aliases, duplicates
from pairplay.plans.music.artists import misspelled_artists, resolve_aliases
from tests.checks import assert_same_rows, get_reference_rows
from tests.datasets import number_lines, write_folder
from tests.traffic import measured


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\0🎵", max_size=5), max_size=30))
def test_spellings_share_pattern_iff_within_one_edit(spellings):
    pattern_hashes = wildcard_pattern_hashes(
        pa.array(spellings, pa.string())
    ).to_pylist()
    assert [len(set(hashes)) for hashes in pattern_hashes] == [
        2 * len(spelling) + 1 for spelling in spellings
    ]
    for (left, left_hashes), (right, right_hashes) in combinations(
        zip(spellings, pattern_hashes), 2
    ):
        assert bool(set(left_hashes) & set(right_hashes)) == is_within_one_edit(
            left, right
        )


@pytest.mark.parametrize("large", [False, True])
def test_suggests_most_played_match_for_misspelled_name(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("at_scale")
    long_name = "la" * 2000
    artists = {
        1: ("Mötley Crew", 90),
        2: ("MOTLEY  crew", 5),
        3: ("Mötley Creww", 0),
        4: ("motley crw", 1),
        5: ("mötley crew", 2),
        6: ("Abba", 50),
        7: ("Abbe", 1),
        8: ("Mötley Brew", 500),
        9: (long_name + "x", 3),
        10: (long_name + "y", 2),
        11: ("Equal One", 4),
        12: ("Equal Ona", 4),
    }
    data_dir = write_folder(
        tmp_path,
        artist_lines=number_lines(
            [f"{artist_id}\t{name}" for artist_id, (name, _) in artists.items()]
        ),
        play_counts=[
            (artist_id, 1, artist_id, plays)
            for artist_id, (_, plays) in artists.items()
            if plays
        ],
        alias_lines=number_lines(["8\t1"]),
    )
    result_df = misspelled_artists(spark, data_dir)
    expected = [
        (2, 1, None),
        (3, 1, None),
        (4, 2, None),
        (7, 6, None),
        (8, 1, 1),
        (10, 9, None),
    ]
    assert [row.artist_id for row in result_df.filter("is_short").collect()] == [7]
    assert_same_rows(
        result_df.select("artist_id", "suggested_id", "canonical_id"), expected
    )
    assert_same_rows(result_df, get_reference_rows("misspelled_artists", data_dir))


def test_suggestions_mostly_match_manual_aliases(spark, small):
    aliased_df = misspelled_artists(spark, small).filter("canonical_id IS NOT NULL")
    assert (
        aliased_df.filter("suggested_id = canonical_id").count()
        >= 0.8 * aliased_df.count()
        > 0
    )


def test_applying_all_suggestions_adds_no_cycles(spark, small):
    aliases_df = resolve_aliases(spark, small)
    suggestions_df = misspelled_artists(spark, small).select(
        "artist_id", "suggested_id"
    )
    non_canonical_ids = {
        row.alias_id for row in aliases_df.filter("alias_id != canonical_id").collect()
    }
    assert not non_canonical_ids & {
        row.suggested_id for row in suggestions_df.collect()
    }
    merged_df = aliases.resolve(
        aliases_df.selectExpr("*", "0 AS pos").union(
            suggestions_df.selectExpr("*", "1")
        )
    )
    cyclic_before, cyclic_after = (
        set(aliases.transitive_closure(df).filter("is_cyclic").collect())
        for df in (aliases_df, merged_df)
    )
    assert cyclic_after <= cyclic_before


def test_shuffled_row_count_is_bounded_for_long_names(spark):
    artists_df = spark.range(2000).selectExpr(
        "id AS artist_id",
        "md5(string(id DIV 2)) || id % 2 AS name",
        "id AS plays",
        "bigint(NULL) AS canonical_id",
    )
    with measured(spark) as metrics:
        matches = duplicates.find_fuzzy_name_matches(
            artists_df.selectExpr("*", "name AS spelling"), short_length=6
        ).collect()
    assert sorted((row.artist_id, row.suggested_id) for row in matches) == [
        (i, i + 1) for i in range(0, 2000, 2)
    ]
    assert 0 < metrics.shuffled_rows < 10 * 2000


@pytest.mark.parametrize("crowded", [False, True])
def test_detects_typo_at_every_position(spark, tmp_path, monkeypatch, crowded):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 600)
    monkeypatch.setattr(limits, "SKEW_SAMPLE_FRACTION", 1.0)
    names = [f"the same beginning {i}" for i in range(50)] if crowded else []
    for case_index, (length, edit_pos, edit_width) in enumerate(
        product(range(1, 8), range(8), range(2))
    ):
        if edit_pos + edit_width <= length:
            name = "".join(chr(0x4E00 + 8 * case_index + i) for i in range(length))
            names += [name, name[:edit_pos] + "🎵" + name[edit_pos + edit_width :]]
    data_dir = write_folder(
        tmp_path,
        artist_lines=number_lines(
            [f"{artist_id}\t{name}" for artist_id, name in enumerate(names)]
        ),
        play_counts=[
            (artist_id, 1, artist_id, artist_id * 37 % 211 - 20)
            for artist_id in range(len(names))
        ],
        alias_lines=number_lines(["5\t6"]),
    )
    assert_same_rows(
        misspelled_artists(spark, data_dir),
        get_reference_rows("misspelled_artists", data_dir),
    )
