"""Vectorised word and shingle hashing matches the string-based reference implementation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pairplay.llm.batches import sum_over_partitions, slice_by_text_size
from pairplay.llm.words import (
    hash_normalised_words,
    shingle_sets,
    hash_whitespace_words,
)
from tests.llm.brute_force import shingles, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS

texts = st.lists(
    st.text("aAb \t\n\0é語", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
    min_size=1,
    max_size=8,
)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(texts)
def test_hashes_are_equal_iff_words_are_equal(docs):
    actual = hash_whitespace_words(pa.array(docs))
    expected = [split_words(text) for text in docs]
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected]
    pairs = set(zip(actual.hashes.tolist(), sum(expected, []), strict=True))
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@hypothesis_settings
@given(texts, st.sampled_from([1, 2, 5]))
def test_shingle_hashing_preserves_intersection_sizes(docs, size):
    actual = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(docs), size)]
    expected = [shingles(text, size) for text in docs]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_normalised_words_ignore_case_and_punctuation():
    raw = "“ÉCOLE”—it’s\u00a0(here), ¿no? 語言。"
    normalised = "école it s here no 語 言"
    actual = hash_normalised_words(pa.array([raw, normalised]))
    assert actual.of(0).tolist() == actual.of(1).tolist() and len(actual.of(0)) == len(
        re.findall(r"\S+", normalised)
    )


def test_slices_are_bounded_and_keep_rows_intact():
    batch = pa.record_batch({"text": ["x" * 5000, None, *["y" * 100] * 50]})
    slices = list(slice_by_text_size([batch], size=1000))
    assert [text for part in slices for text in part["text"].to_pylist()] == [
        "x" * 5000,
        "",
        *["y" * 100] * 50,
    ]
    assert max(len(part) for part in slices) <= 7


def test_partial_sums_are_aggregated_across_partitions(spark):
    def compute_histogram(batches):
        counts = sum(
            np.bincount(batch["id"].to_numpy() % 10_000, minlength=10_000)
            for batch in batches
        )
        return counts.reshape(100, 100)

    assert (
        sum_over_partitions(
            spark.range(0, 30_000, numPartitions=7), compute_histogram, (100, 100)
        )
        == 3
    ).all()
    assert not sum_over_partitions(spark.range(0), compute_histogram, (100, 100)).any()
