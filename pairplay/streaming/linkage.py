"""Streaming jobs for record linkage data."""

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators import profiling
from pairplay.operators.ingest import PAIR_FORMAT
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.tables import PAIR_LINES
from pairplay.streaming.feed import Feed

_PAIR_SCHEMA = "pos BIGINT, file_name STRING, id1 BIGINT, id2 BIGINT, scores ARRAY<DOUBLE>, matched BOOLEAN"


def stream_ingest_pairs(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Parse incoming linkage lines into the typed ``pairs`` table, and append malformed lines to ``quarantine``."""
    feed = Feed(spark, source, PAIR_LINES, output, poll_seconds, file_format)
    pairs_sink = feed.appending(
        "pairs", lambda lines: PAIR_FORMAT.parse(lines, keep=["pos", "file_name"])
    )
    feed.run("pairs", pairs_sink, feed.quarantining(PAIR_FORMAT))
    return feed.appended("pairs", _PAIR_SCHEMA)


def stream_score_profile(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Maintain running score statistics for matches and non-matches, publishing ``profile`` after each batch.

    Each task shuffles one partial aggregate per match flag and score index. The streaming state is just those
    18 rows regardless of input size, so it is kept in a single partition.
    """
    feed = Feed(spark, source, PAIR_LINES, output, poll_seconds, file_format)
    schema = f"matched BOOLEAN, score_index INT, {profiling.STATS_SCHEMA}"
    table = KeyedTable(
        feed.folder / "profile",
        schema,
        ["matched", "score_index"],
        combine=lambda profile: profile,
    )
    stats_writer = profiling.profile(
        PAIR_FORMAT.parse(feed.rows()), by=["matched"]
    ).writeStream.outputMode("complete")
    table_writer = stats_writer.foreachBatch(
        lambda profile, _batch_id: table.replace(profile)
    )
    feed.run_query(
        "profile", table_writer, settings={"spark.sql.shuffle.partitions": "1"}
    )
    return table.read()
