"""Tests for data mixing: budgets are allocated hierarchically by weight, and each leaf samples a prefix of its epochs."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, shiftrightunsigned, xxhash64

from pairplay.llm import mixing, queries
from pairplay.llm.mixing import Level, Recipe
from pairplay.session import create_small_df
from tests.checks import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, domain STRING, lang STRING, source STRING, tokens BIGINT"
LEVELS = [Level("domain", {"web": 3, "books": 1}), Level("lang"), Level("source")]


def collect_budgets(
    spark, leaf_tokens: dict[str, int], recipe: Recipe
) -> dict[str, int]:
    docs = create_small_df(
        spark,
        [(0, *path.split("/"), tokens) for path, tokens in leaf_tokens.items()],
        SCHEMA,
    )
    return {
        "/".join(row.path): row.budget
        for row in mixing.compute_budgets(docs, recipe, col("tokens")).collect()
    }


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ([999, 999, 999, 999], [150, 150, 300, 200]),
        ([50, 999, 999, 999], [50, 250, 300, 200]),
        ([50, 100, 999, 999], [50, 100, 450, 200]),
        ([50, 100, 150, 999], [50, 100, 150, 500]),
        ([50, 100, 150, 0], [50, 100, 150, 0]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, supplies, expected
):
    paths = ["web/en/a", "web/en/b", "web/de/c", "books/en/d"]
    budgets = collect_budgets(
        spark, dict(zip(paths, supplies, strict=True)), Recipe(LEVELS, total_tokens=800)
    )
    assert [budgets[path] for path in paths] == expected
    assert budgets[""] == sum(expected) and budgets["web"] == sum(expected[:3])


def test_allocates_remainder_among_tied_siblings_and_skips_zero_weights(spark):
    levels = [
        Level("domain"),
        Level("lang", {"de": 0, ("books", "de"): 1}),
        Level("source"),
    ]
    leaf_tokens = {
        "web/en/a": 40,
        "web/en/b": 40,
        "web/en/c": 40,
        "web/de/a": 900,
        "books/de/a": 10,
    }
    budgets = collect_budgets(
        spark, leaf_tokens, Recipe(levels, total_tokens=115, max_epochs=1.5)
    )
    assert [budgets[path] for path in leaf_tokens] == [34, 33, 33, 0, 15]


@pytest.mark.parametrize("large", [False, True])
def test_each_leaf_samples_shortest_prefix_meeting_its_budget(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(1)
    token_counts = [*range(40), None, 900]
    choices = (
        ["web", "books", None],
        ["en"] * 5 + ["de", None],
        ["hot"] * 6 + ["a", "b", None],
        token_counts,
    )
    docs = create_small_df(
        spark, [(doc_id, *map(rng.choice, choices)) for doc_id in range(1500)], SCHEMA
    )
    recipe = Recipe(LEVELS, share=0.8, max_epochs=2.5, seed=3)
    sort_keys = [
        shiftrightunsigned(xxhash64(lit(3), lit(epoch).cast("bigint"), "doc_id"), 2)
        for epoch in range(3)
    ]
    rows = docs.withColumn("turns", array(*sort_keys)).collect()
    expected = []
    leaves = (
        mixing.compute_budgets(docs, recipe, col("tokens"))
        .where("size(path) = 3")
        .collect()
    )
    for leaf in leaves:
        leaf_rows = [row for row in rows if list(row[1:4]) == leaf.path]
        remaining_budget = leaf.budget
        for epoch in range(3):
            is_full_epoch = remaining_budget >= leaf.n_tokens > 0
            for row in sorted(leaf_rows, key=lambda row: row.turns[epoch]):
                if remaining_budget > 0 or is_full_epoch:
                    expected.append((row.doc_id, epoch))
                    remaining_budget -= row.tokens or 0
    assert sum(leaf.budget for leaf in leaves) == round(
        0.8 * sum(row.tokens or 0 for row in rows)
    )
    actual = mixing.sample_mixture(docs.repartition(5), recipe, col("tokens")).select(
        "doc_id", "epoch"
    )
    assert sorted(actual.collect()) == sorted(expected) and {
        epoch for _, epoch in expected
    } == {0, 1, 2}


def test_different_seeds_sample_different_documents(spark):
    docs = documents(spark, ["one two"] * 100)
    sample_a, sample_b = (
        collect_sorted(
            mixing.sample_mixture(docs, Recipe([Level("lang")], share=0.5, seed=seed))
        )
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 50 and sample_a != sample_b


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, 1, 1, *range(6)])
    )
    docs = docs.withColumn("epoch", lit("old"))
    mixture_df = mixing.sample_mixture(
        docs, Recipe([Level("lang"), Level("source")], share=2, max_epochs=2)
    )
    assert mixture_df.columns == docs.columns and preserves_conflicting_columns(
        mixture_df
    )
    assert Counter(mixture_df.select("text", "epoch").collect()) == Counter(
        (text, epoch) for text in texts for epoch in (0, 1)
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_sample_is_empty_when_input_has_no_tokens(spark, texts):
    assert (
        mixing.sample_mixture(
            documents(spark, texts), Recipe([Level("lang")], total_tokens=10)
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})


def test_job_matches_domain_weights_without_python_udfs(spark, small):
    mixture_df = queries.mix_sources(spark, small)
    domain_tokens = mixture_df.toPandas().groupby("domain").n_tokens.sum()
    assert (domain_tokens / domain_tokens.sum()).to_dict() == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=0.03
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        mixture_df._jdf.queryExecution().executedPlan().toString(),
    )
