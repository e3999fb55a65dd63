"""Tests that near-duplicate components match a brute-force all-pairs comparison, regardless of component size."""

import duckdb
import numpy as np
import pytest

from pairplay.llm import linking, near_duplicates, queries
from pairplay.llm.near_duplicates import Settings
from pairplay.session import create_small_df
from tests.checks import assert_same_rows, collect_sorted
from tests.llm.brute_force import near_duplicate_rows, find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_words,
    replace_random_words,
    with_conflicting_columns,
)
from tests.stops import simulate_executor_loss


@pytest.fixture
def small_blocks(monkeypatch, at_scale):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr("pairplay.limits.LINKS_PER_TASK", 1000)


def make_near_duplicate_texts() -> list[str | None]:
    """Build a corpus with variants above and below the threshold, a transitive chain, exact duplicates and a shared passage."""
    original = generate_words(0, 120)
    chain = [generate_words(1, 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 4, step))
    variants = [replace_random_words(original, i % 11, i) for i in range(70)]
    shared_prefix_docs = [
        generate_words(2, 60) + generate_words(100 + i, 25) for i in range(20)
    ]
    return [
        " ".join(words)
        for words in [*variants, *chain, *shared_prefix_docs, *[original] * 30]
    ] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_brute_force(spark, size):
    texts = make_near_duplicate_texts()
    components_df = near_duplicates.find_components(
        documents(spark, texts), Settings(shingle_words=size)
    )
    simulate_executor_loss(spark)
    assert_same_rows(components_df, near_duplicate_rows(dict(enumerate(texts)), size))


def test_components_are_preserved_when_groups_are_split_across_tasks(
    spark, small_blocks, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = make_near_duplicate_texts()
    components_df = near_duplicates.find_components(
        documents(spark, texts), Settings(shingle_words=2)
    )
    assert_same_rows(components_df, near_duplicate_rows(dict(enumerate(texts)), 2))


@pytest.mark.parametrize(
    ("errors", "hot"), [(0, False), (1, False), (1, True), (2, False)]
)
def test_connects_all_pairs_within_hamming_radius(spark, configure, errors, hot):
    settings = Settings(percent=100, chunks=4, chunk_errors=errors)
    rng = np.random.default_rng(errors)
    symbols = np.repeat(rng.integers(0, 255, (60, 4, 6), np.uint8), 2, axis=0)
    # Worst case: all chunks but one exceed the mismatch limit by one. In odd-numbered pairs, that chunk exceeds it too.
    for pair in range(60):
        for chunk, n_mismatches in enumerate(
            rng.permutation([errors + 1] * 3 + [errors + pair % 2])
        ):
            symbols[2 * pair, chunk, rng.permutation(6)[:n_mismatches]] += 1
    if hot:
        configure({"spark.sql.shuffle.partitions": "40"})
        symbols = np.concatenate([symbols, np.repeat(symbols[:1], 3000, axis=0)])
    chunks = np.pad(symbols, [(0, 0), (0, 0), (0, 2)]).view("<i8")[:, :, 0]
    signatures = create_small_df(
        spark, enumerate(chunks.tolist()), "id BIGINT, signature ARRAY<BIGINT>"
    )
    edges = near_duplicates.hamming_links(
        near_duplicates.find_candidate_buckets(signatures, settings),
        signatures,
        settings,
    )
    components = find_connected_components(range(len(symbols)), edges.collect())
    assert list(components.values()) == [
        node - (node % 4 == 1) for node in range(120)
    ] + [0] * (len(symbols) - 120)


def test_large_group_has_bounded_edge_count_and_task_size(spark, small_blocks):
    def match_all(batch):
        assert np.unique(batch["tile"], return_counts=True)[1].max() <= 64
        return lambda row, candidates: np.ones(len(candidates), bool)

    members = spark.range(600).selectExpr("0L AS group", "id", "1 AS n_bytes")
    edges = linking.find_spanning_edges(
        members, members.select("id"), match_all
    ).collect()
    assert (
        set(find_connected_components(range(600), edges).values()) == {0}
        and len(edges) < 1200
    )


def test_prunes_shared_template_candidates_but_detects_near_duplicates(
    spark, monkeypatch
):
    original_hamming_links = near_duplicates.hamming_links
    max_bucket_sizes = []

    def spy_hamming_links(buckets, *args):
        max_bucket_sizes.append(
            buckets.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return original_hamming_links(buckets, *args)

    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(near_duplicates, "hamming_links", spy_hamming_links)
    pages = [
        generate_words(0, 150) + generate_words(seed, 50) for seed in range(1, 301)
    ]
    texts = [
        " ".join(words) for words in (*pages, replace_random_words(pages[7], 2, 0))
    ]
    components_df = near_duplicates.find_components(documents(spark, texts))
    assert (
        collect_sorted(
            components_df.filter("NOT kept").select("doc_id", "component_id")
        )
        == [(300, 7)]
        and max_bucket_sizes[0] <= 16
    )


def test_similarity_threshold_is_inclusive_and_exact(spark):
    words = [f"w{i}" for i in range(1000)]
    disjoint_words = [word.upper() + "x" for word in words]
    texts = [
        " ".join(part)
        for part in (words, words[:800], disjoint_words, disjoint_words[:799])
    ]
    components_df = near_duplicates.find_components(
        documents(spark, texts), Settings(shingle_words=1)
    )
    assert collect_sorted(components_df.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_long_text_is_not_truncated(spark):
    prefix = generate_words(1, 150_000)
    suffix = generate_words(2, 150_000)
    texts = [
        " ".join(words)
        for words in (
            prefix + suffix,
            replace_random_words(prefix, 500, 0) + suffix,
            prefix + generate_words(3, 150_000),
        )
    ]
    assert [
        row[2]
        for row in collect_sorted(
            near_duplicates.find_components(documents(spark, texts))
        )
    ] == [0, 0, 2]


def test_keeps_one_row_per_component_with_edge_case_ids_and_columns(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 50)) for seed in range(3))
    texts = [text_a, text_a, text_a, text_b, text_b, text_a, text_c, None, None]
    ids = [5, 5, 7, 7, 9, None, 2, 3, 4]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    components_df = (
        near_duplicates.find_components(docs)
        .select("doc_id", "component_id", "kept")
        .distinct()
    )
    representatives = [(doc_id, doc_id, True) for doc_id in (None, 2, 3, 4, 5)]
    assert_same_rows(components_df, [*representatives, (7, 5, False), (9, 5, False)])
    deduplicated_df = near_duplicates.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        deduplicated_df
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in representatives]
    )


def test_deduplicate_handles_empty_input(spark):
    assert near_duplicates.deduplicate(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "setting",
    [{"percent": 50}, {"symbol_bits": 9}, {"chunk_errors": 6}, {"shingle_words": 0}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Settings(**setting)


def test_job_matches_reference_sql(spark, small):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(queries.group_near_duplicates(spark, small), expected)
