"""Tests for query plan and scalability properties that results on small datasets do not reveal."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from pairplay import limits
from pairplay.jobs import JOBS
from pairplay.operators import aliases, clusters
from pairplay.operators.factors import Factors
from pairplay.session import run_concurrently
from pairplay.skew import skew_join, split_large_groups
from pairplay.sources import scratch
from pairplay.sources.location import Location


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_skewed_df(spark):
    return spark.range(0, 60_000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS member"
    )


@pytest.mark.parametrize(
    ("how", "key"),
    [
        ("inner", "key"),
        ("left_semi", "string(key)"),
        ("left", "key"),
        ("left", "nullif(key, 0)"),
        ("left_anti", "nullif(key, 0)"),
    ],
)
def test_skew_join_spreads_hot_key_across_partitions(spark, configure, how, key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = make_skewed_df(spark).selectExpr(f"{key} AS key", "member")
    lookup_df = skewed_df.groupBy("key").count().where("count > 1 OR xxhash64(key) > 0")
    joined_df = skew_join(skewed_df, lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    partition_sizes = Counter(
        row.task
        for row in joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert max(partition_sizes.values()) < 6000


def test_splits_only_large_groups_and_preserves_row_count(spark, monkeypatch):
    monkeypatch.setattr(limits, "ROWS_PER_GROUP", 1000)
    part_sizes_df = (
        split_large_groups(make_skewed_df(spark), "key", "member")
        .groupBy("key", "part")
        .count()
    )
    max_part_size, total_rows, extra_parts = part_sizes_df.selectExpr(
        "max(count)", "sum(count)", "count_if(part > 0)"
    ).first()
    assert max_part_size < 1200 and total_rows == 60_000 and extra_parts == 19


def test_rejects_factor_table_over_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 100)
    with pytest.raises(ValueError, match="too many"):
        Factors.measure(
            spark.range(10).selectExpr("id", "array(1D) AS features")
        ).for_broadcast()


def test_top_played_applies_window_group_limit_before_shuffle(spark, tiny):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_executed_plan(JOBS["top_played"](spark, tiny)),
    )


def test_user_filter_is_pushed_down_to_scan(spark, tiny):
    assert "EqualTo(user_id,7)" in get_executed_plan(
        JOBS["user_history"](spark, tiny, user_id=7)
    )


@pytest.mark.parametrize(
    "name",
    ["score_separation", "score_correlations", "threshold_sweep", "missing_patterns"],
)
def test_score_reports_scan_one_column_once_without_python_udfs(spark, tiny, name):
    plan = get_executed_plan(JOBS[name](spark, tiny))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<line:string>"]
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["ingest_pairs", "sample_pairs_with_replacement", "standardize_scores"]
)
def test_row_wise_jobs_do_not_shuffle(spark, tiny, name):
    assert "Exchange" not in get_executed_plan(JOBS[name](spark, tiny))


def test_long_chains_converge_in_few_iterations(spark, monkeypatch):
    staged_dfs = []
    for module in (aliases, clusters):
        monkeypatch.setattr(
            module, "stage", lambda df: staged_dfs.append(df) or scratch.stage(df)
        )
    monkeypatch.setattr(limits, "LINKS_PER_TASK", 100)
    chain_df = spark.range(20_000).selectExpr("id + 1", "id")

    closure_df = aliases.transitive_closure(chain_df.toDF("alias_id", "canonical_id"))
    assert closure_df.where("final_id = 0 AND hops = alias_id").count() == 20_000
    clusters_df = clusters.linked_records(chain_df.toDF("id1", "id2"))
    assert (
        clusters_df.where("cluster_id = 0 AND cluster_size = 20001").count() == 20_001
    )
    assert len(staged_dfs) < 35


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in scratch.stage(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_tables_staged_in_scope(spark):
    def files_exist(df):
        return all(Location(spark, file).exists() for file in df.inputFiles())

    outer_df = scratch.stage(spark.range(3))
    with scratch.short_lived_stages(spark):
        scoped_dfs = [
            scratch.stage(outer_df),
            *run_concurrently(spark, [lambda: scratch.stage(outer_df)]),
        ]
        assert all(map(files_exist, scoped_dfs))
    assert not any(map(files_exist, scoped_dfs))
    assert files_exist(outer_df) and files_exist(scratch.stage(outer_df))


def test_checkpoint_dir_is_required_on_cluster():
    fake_sc = SimpleNamespace(
        applicationId="made-up", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))
