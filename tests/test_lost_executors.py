"""Data lost with an executor can be recomputed, both between job steps and after the job returns."""

import pytest

from pairplay.jobs import JOBS
from pairplay.sources.location import Location
from tests.checks import assert_same_rows, get_reference_rows
from tests.stops import simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["scan_lines", "match_clusters", "alias_closure", "merge_new_plays"]
)
def test_job_recovers_from_executor_loss_after_every_step(
    spark, awkward, at_scale, monkeypatch, name
):
    original_read = Location.read_parquet
    monkeypatch.setattr(
        Location,
        "read_parquet",
        lambda *args: simulate_executor_loss(spark) or original_read(*args),
    )
    result = JOBS[name](spark, awkward)
    for _ in range(2):
        assert_same_rows(result, get_reference_rows(name, awkward))
        simulate_executor_loss(spark)
