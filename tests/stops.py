"""Fault injection helpers for interrupting a job and inspecting its partial output."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at(owner, name: str, call: int = 1, after: bool = False):
    """Raise ``SimulatedCrash`` instead of the nth call to a function, or just after it if ``after`` is set."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(owner, name, wrapper):
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every path under a folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing every executor in a cluster."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
