"""Memory usage tests for aggregating plays by canonical artist. All plays are synthetic."""

import pytest

from pairplay import limits
from pairplay.operators import aliases
from tests.traffic import measured


def test_task_memory_does_not_grow_with_input_size(spark, monkeypatch, configure):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 100_000)
    configure({"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"})
    alias_map = spark.sql("SELECT 1L AS alias_id, 2L AS canonical_id")

    def measure_task_memory(n_rows):
        plays = spark.range(n_rows, numPartitions=1).selectExpr(
            "id DIV 9 AS user_id", "id % 9 AS artist_id", "1 plays"
        )
        with measured(spark) as metrics:
            assert (
                aliases.canonicalize(plays, alias_map)
                .selectExpr("sum(plays)")
                .first()[0]
                == n_rows
            )
        return metrics.task_memory

    assert measure_task_memory(3_000_000) < 1.2 * measure_task_memory(750_000)


@pytest.mark.parametrize(
    "artist",
    ["id % 1000", "IF(id % 10 = 9, -1, id % 1000)"],
    ids=["even", "one hot artist"],
)
def test_alias_join_without_broadcast_uses_bounded_memory(
    spark, monkeypatch, configure, artist
):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 100_000)
    closure = aliases.transitive_closure(
        spark.range(1, 4).selectExpr("id AS alias_id", "id + 1 AS canonical_id")
    )
    alias_map = closure.withColumnRenamed("final_id", "canonical_id")
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "1",
        }
    )

    def measure_task_memory(n_rows):
        plays = spark.range(n_rows).selectExpr(
            "id DIV 9 AS user_id", f"{artist} AS artist_id", "1 AS plays"
        )
        with measured(spark) as metrics:
            sums = (
                aliases.canonicalize(plays, alias_map)
                .selectExpr("sum(plays)", "sum(n_remapped)")
                .first()
            )
        assert tuple(sums) == (n_rows, n_rows * 3 // 1000)
        return metrics.task_memory

    assert measure_task_memory(3_000_000) < 1.2 * measure_task_memory(750_000)
