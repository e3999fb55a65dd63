"""The quarantine table for rejected input lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pairplay.sources.location import Location

SCHEMA = "source_table STRING, pos BIGINT, file_name STRING, line_no BIGINT, line STRING, reason STRING"

# Lines from text files are keyed by line number, because ``pos`` shifts when files are added to a folder.
_DEDUP_KEY = "struct(source_table, file_name, coalesce(line_no, pos) AS place, line)"


def add_to_quarantine(rejected_df: DataFrame, quarantine: Location) -> None:
    """Append rejected lines that are not already quarantined, so that reruns are idempotent."""
    if quarantine.exists():
        existing_keys = read_quarantine(quarantine).selectExpr(f"{_DEDUP_KEY} AS held")
        rejected_df = rejected_df.join(
            existing_keys, expr(f"{_DEDUP_KEY} = held"), "left_anti"
        )
    # Rebalance to avoid small files, since each scan task produces only a few rejected lines.
    rejected_df.hint("rebalance").write.mode("append").parquet(quarantine.path)


def read_quarantine(quarantine: Location) -> DataFrame:
    """Read all quarantined lines with their source and rejection reason."""
    return quarantine.spark.read.schema(SCHEMA).parquet(
        quarantine.path, recursiveFileLookup=True
    )
