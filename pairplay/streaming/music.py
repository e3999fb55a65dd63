"""Streaming jobs for plays, alias corrections and recommendation requests.

Totals per user, artist or day grow without bound and may be corrected at any time, so they are kept in
stored tables rather than in the streaming state store.
"""

from pyspark.sql import DataFrame, SparkSession

from pairplay.functions.expressions import named_columns
from pairplay.operators import aliases
from pairplay.operators.ingest import ALIAS_FORMAT, PLAY_FORMAT
from pairplay.operators.ranking import top_per_group
from pairplay.operators.recommend import LIST_LENGTH
from pairplay.operators.search import VectorSearch
from pairplay.plans.music.inputs import TRAINING_TABLE, MusicData
from pairplay.session import get_shuffle_partitions
from pairplay.skew import skew_join
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.lines import TEXT_FILE
from pairplay.sources.location import Location
from pairplay.sources.models import CURRENT
from pairplay.sources.scratch import short_lived_stages, stage
from pairplay.sources.tables import ALIAS_LINES, PLAY_LINES, REQUESTS
from pairplay.streaming.feed import Feed

_RESPONSE_SCHEMA = (
    "request_id BIGINT, user_id BIGINT, place INT, artist_id BIGINT, score DOUBLE"
)

# RocksDB keeps streaming state off the executor heap; changelog checkpointing writes only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_training_table(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Upsert incoming plays into ``training_table``, using a snapshot of the alias map taken at job start.

    Malformed lines are appended to ``quarantine``. The training jobs can read ``output`` directly.
    """
    alias_map = stage(MusicData(spark, source).alias_map())
    feed = Feed(spark, source, PLAY_LINES, output, poll_seconds, file_format)
    table = _open_totals_table(
        feed.folder / TRAINING_TABLE, user_id="BIGINT", artist_id="BIGINT"
    )

    def build_updates(lines: DataFrame) -> DataFrame:
        plays = aliases.apply_aliases(PLAY_FORMAT.parse(lines), alias_map)
        return plays.selectExpr("user_id", "artist_id", "plays", "1L AS n_lines")

    feed.run(
        TRAINING_TABLE,
        feed.upserting(table, build_updates),
        feed.quarantining(PLAY_FORMAT),
    )
    return table.read()


def stream_daily_artist_plays(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Maintain ``daily_plays`` totals by artist and UTC file date, updating earlier days when late files arrive.

    Lines with a null ``file_time`` cannot be assigned to a day and are dropped.
    """
    feed = Feed(spark, source, PLAY_LINES, output, poll_seconds, file_format)
    table = _open_totals_table(
        feed.folder / "daily_plays", play_day="DATE", artist_id="BIGINT"
    )

    def build_updates(lines: DataFrame) -> DataFrame:
        plays = PLAY_FORMAT.parse(
            lines.filter("file_time IS NOT NULL"), keep=["file_time"]
        )
        return plays.selectExpr(
            "date(file_time) AS play_day", "artist_id", "plays", "1L AS n_lines"
        )

    feed.run_query(
        "daily_plays",
        feed.rows().writeStream.foreachBatch(feed.upserting(table, build_updates)),
    )
    return table.read().select("play_day", "artist_id", "n_lines", "plays")


def _open_totals_table(folder: Location, **key_types: str) -> KeyedTable:
    """Open a keyed table that sums ``plays`` and ``n_lines`` by the given keys."""
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in key_types.items()),
            "plays BIGINT",
            "n_lines BIGINT",
        ]
    )
    sums = named_columns(plays="sum(plays)", n_lines="sum(n_lines)")
    return KeyedTable(
        folder, schema, list(key_types), lambda df: df.groupBy(*key_types).agg(*sums)
    )


def stream_alias_map(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Upsert incoming corrections into ``alias_map``, keeping the latest record for each alias.

    Records are ranked by source order, not arrival order: by file name for text files, then by ``pos``.
    """
    feed = Feed(spark, source, ALIAS_LINES, output, poll_seconds, file_format)
    schema = f"{aliases.MAP_SCHEMA}, text_file STRING"
    table = KeyedTable(
        feed.folder / "alias_map", schema, ["alias_id"], _get_latest_aliases
    )

    def build_updates(lines: DataFrame) -> DataFrame:
        return ALIAS_FORMAT.parse(
            lines.selectExpr("*", TEXT_FILE), keep=["text_file", "pos"]
        )

    feed.run("alias_map", feed.upserting(table, build_updates))
    return table.read().drop("text_file")


def _get_latest_aliases(entries: DataFrame) -> DataFrame:
    return top_per_group(
        entries, "alias_id", "text_file DESC NULLS LAST, pos DESC", 1
    ).drop("place")


def stream_recommend_requests(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    model: str = CURRENT,
    store: str | None = None,
    count: int = LIST_LENGTH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append the top artists to ``answers`` for each incoming request whose user is in the model.

    Each user is scored once per batch. Retries can arrive at any time, so requests are deduplicated against
    all previous request ids. That state is kept on disk in ``state_partitions`` partitions, which defaults to
    the session's shuffle partition count and cannot be changed after the first run.
    """
    factor_model = MusicData(spark, source, store).model(model)
    artist_search = VectorSearch(factor_model.artists)
    feed = Feed(spark, source, REQUESTS, output, poll_seconds, "parquet")

    def build_responses(requests: DataFrame) -> DataFrame:
        users = factor_model.users.join(
            requests.select("user_id").distinct(), "user_id", "left_semi"
        )
        return skew_join(requests, artist_search.top(users, count), "user_id")

    response_sink = feed.appending("answers", build_responses)

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        try:
            # count() runs the batch, committing its ids to the state store even if its responses are already written.
            if requests.persist().count():
                with short_lived_stages(spark):
                    response_sink(requests, batch_id)
        finally:
            requests.unpersist()

    request_stream = (
        feed.rows().filter("user_id IS NOT NULL").select("request_id", "user_id")
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or get_shuffle_partitions(spark)
        )
    }
    writer = request_stream.dropDuplicates(["request_id"]).writeStream.foreachBatch(
        process_batch
    )
    feed.run_query(
        "answers", writer, settings=_ROCKSDB_STATE_SETTINGS | partition_settings
    )
    return feed.appended("answers", _RESPONSE_SCHEMA)
