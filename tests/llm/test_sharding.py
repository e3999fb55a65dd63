"""Tests that sharding matches recursive bit-by-bit splitting of hash buckets and preserves every row."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lpad, xxhash64

from pairplay.llm import queries, sharding
from pairplay.sources.location import Location
from tests.checks import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def make_variable_length_docs(spark, count: int):
    rng = random.Random(0)
    return documents(
        spark, ["x" * rng.choice([0, 10, 50, 200, 2500, 2600]) for _ in range(count)]
    )


def collect_shard_sizes(docs, max_bytes: int) -> list[tuple[int, int]]:
    shards = sharding.assign_shards(docs, max_bytes).groupBy("shard")
    return [
        tuple(row)[1:]
        for row in shards.agg(F.sum(sharding.row_bytes(docs)), F.count("*")).collect()
    ]


@pytest.mark.parametrize("large", [False, True])
def test_only_oversized_buckets_are_split(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    docs = make_variable_length_docs(spark, 400)
    rows = docs.select(
        "doc_id", lpad(F.bin(xxhash64("doc_id")), 64, "0"), sharding.row_bytes(docs)
    ).collect()

    def split_bucket(prefix: str) -> dict[int, str]:
        bucket_rows = [
            (doc_id, size)
            for doc_id, hash_bits, size in rows
            if hash_bits.startswith(prefix)
        ]
        if sum(size for _, size in bucket_rows) <= 5000:
            return {doc_id: f"b{prefix}" for doc_id, _ in bucket_rows}
        return split_bucket(prefix + "0") | split_bucket(prefix + "1")

    actual = dict(
        sharding.assign_shards(docs.repartition(5), 5000)
        .select("doc_id", "shard")
        .collect()
    )
    assert (
        actual == split_bucket("")
        and len({len(shard) for shard in actual.values()}) > 5
    )


def test_adding_rows_only_splits_existing_shards(spark):
    sharded_dfs = [
        sharding.assign_shards(make_variable_length_docs(spark, count), 30_000)
        for count in (200, 260)
    ]
    before, after = (dict(df.select("doc_id", "shard").collect()) for df in sharded_dfs)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_splits_hot_keys_and_duplicate_rows_across_shards(spark):
    texts = [f"text {i}" for i in range(600)] + ["copy"] * 300 + ["y" * 5000] * 2
    sizes = collect_shard_sizes(
        documents(spark, texts, [*range(300), *[None] * 300, *[7] * 300, 8, 8]), 1000
    )
    assert sum(count for _, count in sizes) == len(texts)
    assert [count for size, count in sizes if size > 1000] == [1, 1]


def test_shards_round_trip_and_support_key_lookup(spark, tmp_path):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "long " * 200_000] * 3, [None, *range(9)] * 3
    )
    docs = with_conflicting_columns(docs).withColumn(
        "extra", expr("map('k', array(doc_id))")
    )
    folder = Location(spark, tmp_path / "shards")
    manifest = sharding.write_shards(
        docs.withColumn("shard", lit(1)), folder, 2000
    ).collect()
    stored_df = sharding.read_shards(folder)
    assert collect_sorted(stored_df.drop("shard")) == collect_sorted(
        docs
    ) and preserves_conflicting_columns(stored_df)
    assert Counter(row.shard for row in stored_df.collect()) == {
        entry.shard: entry.n_rows for entry in manifest
    }
    assert len(stored_df.inputFiles()) == len(manifest)
    assert [entry.n_rows for entry in manifest if entry.oversized] == [1, 1, 1]
    for key in (None, 3, 8, 99):
        assert collect_sorted(sharding.read_by_key(folder, key)) == collect_sorted(
            stored_df.where(col("doc_id").eqNullSafe(key))
        )


def test_empty_input_has_no_shards(spark, tmp_path):
    folder = Location(spark, tmp_path / "shards")
    assert sharding.write_shards(documents(spark, []), folder, 100).collect() == []
    assert sharding.read_shards(folder).collect() == []


def test_job_assigns_all_documents_to_shards_within_size_limit(spark, small):
    assignments = queries.shard_documents(spark, small, max_bytes=200_000).toPandas()
    assert sorted(assignments.doc_id) == sorted(
        spark.read.parquet(f"{small}/documents.parquet").toPandas().doc_id
    )
    assert (
        assignments.groupby("shard").n_bytes.transform("sum") == assignments.shard_bytes
    ).all()
    assert assignments.shard_bytes.max() <= 200_000
