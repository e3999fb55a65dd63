"""Intermediate tables, staged on the cluster's shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pairplay.sources.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[tuple[str, str | None], str] = {}
_scoped_scratch_folder: ContextVar[Location | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_scratch_folder(spark: SparkSession) -> Location:
    """This application's own folder under ``spark.checkpoint.dir``; it is removed when the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _scratch_folders:
        parent = Location(spark, checkpoint_dir or _get_local_temp_folder(sc.master))
        _scratch_folders[cache_key] = parent.make_application_folder("pairplay").path
    return Location(spark, _scratch_folders[cache_key])


def _get_local_temp_folder(master: str) -> str:
    """Return the local temp folder's URI. Requires a local master, since remote executors cannot reach it."""
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def resolve_output_location(spark: SparkSession, output: str | None) -> Location:
    """Return the location of ``output`` if given, or else a unique path in the scratch folder."""
    return (
        Location(spark, output)
        if output
        else get_scratch_folder(spark) / uuid.uuid4().hex
    )


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the rows to the scratch folder and read them back.

    This truncates the lineage, avoids recomputing a shared result, and gives the optimizer accurate size statistics.
    """
    return _materialize(rows, _new_staging_location(rows.sparkSession), partition_by)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute``, then delete any intermediate tables it staged."""
    location = _new_staging_location(spark)
    with short_lived_stages(spark):
        return _materialize(compute(), location)


def _new_staging_location(spark: SparkSession) -> Location:
    return (
        _scoped_scratch_folder.get() or get_scratch_folder(spark)
    ) / uuid.uuid4().hex


def _materialize(
    rows: DataFrame, location: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(location.path)
    return location.read_parquet(rows.schema)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit. Results needed afterwards must be written elsewhere."""
    folder = get_scratch_folder(spark).make_own_folder("stages")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.withdraw()
