"""Tests for scaled sketches: overlap estimation, exact merging and edge-case texts."""

import pytest
from pyspark.sql.functions import concat_ws, size

from pairplay.llm import fingerprints
from pairplay.llm.fingerprints import (
    downsample_sketch,
    containment,
    merge_sketches,
    jaccard_similarity,
    compute_sketch,
)
from pairplay.session import create_small_df
from tests.checks import assert_same_rows
from tests.llm.brute_force import shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_words,
    replace_random_words,
    with_conflicting_columns,
)


def make_text_pairs(spark, *pairs):
    return create_small_df(spark, pairs, "one STRING, other STRING")


def test_estimates_are_exact_at_scale_one(spark):
    texts = [
        " ".join(replace_random_words(generate_words(0, 60), n_replacements, 0))
        for n_replacements in (0, 1, 9)
    ] + EDGE_CASE_TEXTS
    expected = []
    for left, right in ((left, right) for left in texts for right in texts):
        a, b = shingles(left, 5), shingles(right, 5)
        expected.append(
            (
                left,
                right,
                len(a & b) / len(a) if a else None,
                len(a & b) / len(a | b) if a | b else 1.0,
            )
        )
    sketches = compute_sketch("one", scale=1), compute_sketch("other", scale=1)
    pairs_df = make_text_pairs(spark, *(row[:2] for row in expected))
    assert_same_rows(
        pairs_df.select("*", containment(*sketches), jaccard_similarity(*sketches)),
        expected,
    )


def test_containment_detects_passage_at_end_of_long_document(spark):
    passage = generate_words(1, 2000)
    long_doc = generate_words(2, 400_000)
    pairs_df = make_text_pairs(
        spark,
        *(
            (" ".join(passage), " ".join(long_doc + passage[:length]))
            for length in (2000, 1000, 0)
        ),
    )
    actual = pairs_df.select(
        containment(compute_sketch("one"), compute_sketch("other")),
        size(compute_sketch("other")),
    ).collect()
    assert [score for score, _ in actual] == [
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0, abs=0.01),
    ]
    assert actual[0][1] == pytest.approx(402_000 / 8, rel=0.03)


def test_merged_and_downsampled_sketches_match_recomputed_sketches(spark):
    pairs_df = make_text_pairs(
        spark, (" ".join(generate_words(1, 900)), " ".join(generate_words(2, 900)))
    )
    left, right, concatenated = (
        compute_sketch(text, 4, 1)
        for text in ("one", "other", concat_ws(" ", "one", "other"))
    )
    merged, expected_merged, downsampled, expected_downsampled = pairs_df.select(
        merge_sketches(left, right),
        concatenated,
        downsample_sketch(left, 10),
        compute_sketch("one", 10, 1),
    ).first()
    assert (
        merged == expected_merged
        and downsampled == expected_downsampled
        and 0 < len(downsampled) < len(merged)
    )


def test_computes_containment_against_collection_sketch(spark, at_scale):
    first = generate_words(1, 104)
    second = generate_words(2, 104)
    unseen = generate_words(3, 100)
    collection_df = fingerprints.add_sketches(
        documents(spark, [" ".join(first), " ".join(second), None]), scale=1
    )
    query_df = documents(
        spark,
        [" ".join(second), " ".join(first + unseen), "", "x", "x"],
        [1, 2, 3, None, None],
    )
    actual = fingerprints.collection_containment(
        fingerprints.add_sketches(query_df, scale=1),
        fingerprints.build_collection_sketch(collection_df),
    )
    assert_same_rows(
        actual, [(1, 100, 1.0), (2, 200, 0.5), (3, 0, None), (None, 2, 0.0)]
    )


def test_add_sketches_preserves_columns_and_handles_empty_input(spark):
    assert preserves_conflicting_columns(
        fingerprints.add_sketches(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
        )
    )
    assert fingerprints.add_sketches(documents(spark, [])).collect() == []
