"""Tests that samples have the expected size and distribution and are deterministic for a given seed and input."""

import json
import math
from collections import Counter

import pytest

from pairplay.operators import sampling
from pairplay.plans.linkage import browsing
from pairplay.plans.music import plays
from tests.checks import get_reference_rows, collect_sorted, within_sampling_error
from tests.datasets import (
    make_edge_case_tables,
    make_file_rows,
    make_pair_line,
    write_folder,
)

SAMPLERS = [
    (sampling.bernoulli, 0.3),
    (sampling.poisson, 1.5),
    (sampling.exact, 100),
    (sampling.exact_with_replacement, 100),
]


def table(spark, num_rows):
    return spark.range(0, 3 * num_rows, 3, numPartitions=2).toDF("pos")


def to_row_set(rows):
    return {repr(tuple(row)) for row in rows}


@pytest.mark.parametrize(("sampler", "size"), SAMPLERS)
def test_sample_depends_on_seed_not_row_order_or_partitioning(spark, sampler, size):
    df = table(spark, 1000)
    sampled_rows = collect_sorted(sampler(df, size, seed=1))
    assert sampled_rows == collect_sorted(
        sampler(df.orderBy(df.pos.desc()).repartition(7), size, seed=1)
    )
    assert sampled_rows != collect_sorted(sampler(df, size, seed=-2))


@pytest.mark.parametrize("sampler", [sampler for sampler, _ in SAMPLERS])
def test_allows_zero_and_rejects_negative_sample_size(spark, sampler):
    assert sampler(table(spark, 100), 0).count() == 0
    with pytest.raises(ValueError):
        sampler(table(spark, 100), -1)


@pytest.mark.parametrize("fraction", [1.01, math.nan])
def test_bernoulli_rejects_invalid_fraction(spark, fraction):
    with pytest.raises(ValueError):
        sampling.bernoulli(table(spark, 10), fraction)


@pytest.mark.parametrize("fraction", [0.001, 0.1, 1])
def test_bernoulli_samples_uniformly_across_groups(spark, fraction):
    group_counts = Counter(
        row.pos % 4
        for row in sampling.bernoulli(table(spark, 100_000), fraction).collect()
    )
    assert all(
        within_sampling_error(group_counts[group], 25_000 * fraction)
        for group in range(4)
    )


@pytest.mark.parametrize(
    ("mean", "size"), [(0.01, 50_000), (1.5, 50_000), (900, 2_000)]
)
def test_copy_counts_follow_poisson_distribution(spark, mean, size):
    copy_counts = (
        sampling.poisson(table(spark, size), mean)
        .groupBy("pos")
        .agg({"*": "count", "copy_no": "max"})
        .collect()
    )
    assert all(row["count(1)"] == row["max(copy_no)"] for row in copy_counts)
    histogram = Counter(row["count(1)"] for row in copy_counts) + Counter(
        {0: size - len(copy_counts)}
    )
    assert within_sampling_error(sum(k * n for k, n in histogram.items()), mean * size)
    for k in range(int(2 * mean) + 10):
        assert within_sampling_error(
            histogram[k],
            size * math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)),
        )


@pytest.mark.parametrize("count", [1, 499, 500, 501])
def test_exact_sample_returns_requested_number_of_distinct_rows(spark, count):
    positions = [row.pos for row in sampling.exact(table(spark, 500), count).collect()]
    assert len(positions) == len(set(positions)) == min(count, 500)


@pytest.mark.parametrize(
    ("size", "count"), [(1, 5), (3, 3000), (4000, 4000), (20_000, 4000)]
)
def test_draws_with_replacement_are_uniform_and_independent(spark, size, count):
    draws = sampling.exact_with_replacement(table(spark, size), count).collect()
    assert sorted(row.draw_no for row in draws) == list(range(1, count + 1))
    duplicate_count = count - len({row.pos for row in draws})
    assert within_sampling_error(
        duplicate_count, count - size * (1 - (1 - 1 / size) ** count)
    )
    first_third_count = sum(
        row.pos < size for row in draws if row.draw_no <= count // 2
    )
    assert within_sampling_error(
        first_third_count, count // 2 * math.ceil(size / 3) / size
    )


def test_pair_samples_are_subsets_of_ingested_pairs(spark, small):
    pairs = get_reference_rows("ingest_pairs", small)
    without_replacement = browsing.sample_pairs(spark, small, fraction=0.1).collect()
    with_replacement = (
        browsing.sample_pairs_with_replacement(spark, small, fraction=1.5)
        .drop("copy_no")
        .collect()
    )
    assert to_row_set(without_replacement) | to_row_set(with_replacement) <= to_row_set(
        pairs
    )
    assert within_sampling_error(
        len(without_replacement), 0.1 * len(pairs)
    ) and within_sampling_error(len(with_replacement), 1.5 * len(pairs))


def test_raw_line_samples_include_all_line_types(spark, awkward):
    lines_df = spark.read.parquet(f"{awkward}/pair_lines.parquet").select("pos", "line")
    assert collect_sorted(
        browsing.sample_raw_lines(spark, awkward, fraction=1)
    ) == collect_sorted(lines_df)
    resampled_df = browsing.sample_raw_lines_with_replacement(
        spark, awkward, fraction=30
    )
    assert collect_sorted(
        resampled_df.filter("copy_no = 1").drop("copy_no")
    ) == collect_sorted(lines_df)


def test_play_samples_are_subsets_of_complete_plays(spark, small):
    without_replacement = plays.sample_plays(spark, small, count=1000).collect()
    with_replacement = (
        plays.sample_plays_with_replacement(spark, small, count=10_000)
        .drop("draw_no")
        .collect()
    )
    assert (len(to_row_set(without_replacement)), len(with_replacement)) == (
        1000,
        10_000,
    )
    assert to_row_set(without_replacement) | to_row_set(with_replacement) <= to_row_set(
        get_reference_rows("complete_plays", small)
    )


def test_default_parameters_return_small_samples(spark, small):
    assert (
        browsing.sample_raw_lines(spark, small).count()
        + browsing.sample_pairs(spark, small).count()
        < 5
    )
    assert (
        plays.sample_plays(spark, small).count()
        == plays.sample_plays_with_replacement(spark, small).count()
        == 10
    )


@pytest.mark.parametrize(("count", "expected"), [(-1, 0), (0, 0), (3, 3), (5000, 100)])
def test_preview_row_count_is_clamped(spark, tiny, count, expected):
    assert browsing.preview_raw_lines(spark, tiny, count=count).count() == expected
    assert browsing.preview_pairs(spark, tiny, count=count).count() == expected


def test_preview_skips_repeated_headers(spark, tmp_path):
    lines = [
        make_pair_line(3, 0),
        *["id_1"] * 2000,
        make_pair_line(2, 0),
        make_pair_line(1, 0),
    ]
    data_dir = write_folder(tmp_path / "in", pair_lines=make_file_rows(lines))
    browsing.preview_pairs(
        spark, data_dir, count=2, output=str(tmp_path / "first.json")
    )
    assert [
        pair["id1"] for pair in json.loads((tmp_path / "first.json").read_text())
    ] == [3, 2]
