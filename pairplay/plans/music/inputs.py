"""Load and prepare the inputs for music jobs from a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators import aliases, catalog, listening
from pairplay.operators.ingest import (
    ALIAS_FORMAT,
    ARTIST_FORMAT,
    PLAY_FORMAT,
    LineFormat,
)
from pairplay.plans.lines import RawInput
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.lines import LineTable
from pairplay.sources.location import Location
from pairplay.sources.models import Model, ModelStore
from pairplay.sources.scratch import stage
from pairplay.sources.tables import PLAY_COUNTS, PLAY_LINES, REQUESTS, Input, read_table

# Training jobs read play totals from this table, whether it was built by a one-off load, a merge or a stream.
TRAINING_TABLE = "training_table"

STORED_PLAYS = PLAY_COUNTS.name
PLAY_TABLES = (STORED_PLAYS, TRAINING_TABLE, PLAY_LINES.name)


def open_training_table(base_dir: Location) -> KeyedTable:
    """Open the table of play totals per user and canonical artist under ``base_dir``."""
    return KeyedTable(
        base_dir / TRAINING_TABLE,
        listening.TOTALS_SCHEMA,
        listening.TOTALS_KEY,
        listening.sum_plays,
    )


class MusicData:
    """Opens music inputs lazily, so the data directory only needs the inputs that a job reads.

    ``play_path`` and ``alias_path`` point to play and alias lines outside the data directory. ``store`` is the
    directory for the models and the training table, and defaults to the data directory. ``play_table`` selects
    the listening history from ``PLAY_TABLES``; there is no fallback if that table is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str | None = None,
        play_table: str = STORED_PLAYS,
        *,
        play_path: str | None = None,
        alias_path: str | None = None,
    ):
        if play_table not in PLAY_TABLES:
            raise ValueError(
                f"the play table must be one of {', '.join(PLAY_TABLES)}, not {play_table!r}"
            )
        self._folder = Location(spark, source)
        self._play_table = play_table
        self.models = ModelStore(Location(spark, store or source))
        self._elsewhere = {PLAY_FORMAT: play_path, ALIAS_FORMAT: alias_path}

    @cached_property
    def raw_plays(self) -> RawInput:
        return self._open(PLAY_FORMAT)

    @cached_property
    def raw_aliases(self) -> RawInput:
        return self._open(ALIAS_FORMAT)

    @cached_property
    def raw_artists(self) -> RawInput:
        return self._open(ARTIST_FORMAT)

    def play_counts(self) -> DataFrame:
        """Return all rows of the listening history, including ``pos``."""
        return self._history("pos")

    def plays(self, *metadata_cols: str) -> DataFrame:
        """Return the listening history, dropping rows with nulls. ``metadata_cols`` may include ``pos``."""
        return listening.drop_incomplete_rows(self._history(*metadata_cols))

    def totals(self) -> DataFrame:
        """Sum the listening history per user and artist, leaving ids unchanged."""
        return listening.sum_plays(self.plays())

    def uncorrected_plays(self) -> DataFrame:
        """Return ``plays`` with raw artist ids for alias jobs. Fails for the training table, whose ids are remapped."""
        if self._play_table == TRAINING_TABLE:
            raise ValueError(
                f"this job needs artist ids as delivered, but those of {TRAINING_TABLE} are corrected"
            )
        return self.plays()

    def corrected_totals(self) -> DataFrame:
        """Sum the listening history per user and artist, with aliases applied exactly once."""
        return aliases.canonicalize(self.uncorrected_plays(), self.alias_map())

    def stored_plays(self) -> DataFrame:
        """Return the stored play counts regardless of ``play_table``, dropping rows with nulls."""
        return listening.drop_incomplete_rows(self._read(PLAY_COUNTS))

    def delivered_plays(self) -> DataFrame:
        """Parse the well-formed incoming play lines, which are not yet in the stored play counts."""
        return self.raw_plays.rows()

    def delivered_totals(self) -> DataFrame:
        """Sum the incoming plays per user and artist, with aliases applied."""
        return listening.sum_plays(
            aliases.apply_aliases(self.delivered_plays(), self.alias_map())
        )

    def alias_map(self) -> DataFrame:
        """Return a lookup table with one target artist id per alias id."""
        return _with_known_size(
            aliases.resolve(self.raw_aliases.rows("pos")), self.raw_aliases
        )

    def names(self) -> DataFrame:
        """Return a lookup table with one name per artist id."""
        return _with_known_size(
            catalog.first_name_per_artist(self.raw_artists.rows("pos")),
            self.raw_artists,
        )

    def requests(self) -> DataFrame:
        """Read the log of user and artist requests."""
        return self._read(REQUESTS)

    def model(self, name: str) -> Model:
        """Load the named model from the model store."""
        return self.models.load(name)

    def _history(self, *metadata_cols: str) -> DataFrame:
        if self._play_table == STORED_PLAYS:
            return self._read(PLAY_COUNTS).select(*metadata_cols, *PLAY_FORMAT.columns)
        if self._play_table == PLAY_LINES.name:
            return self.raw_plays.rows(*metadata_cols)
        table = open_training_table(self.models.root)
        if not table.versions():
            raise FileNotFoundError(f"{self.models.root} holds no {TRAINING_TABLE}")
        # Aggregated rows have no source order; sampling only needs a row identifier, so hash the key.
        return (
            table.read()
            .selectExpr("*", "xxhash64(user_id, artist_id) AS pos")
            .select(*metadata_cols, *PLAY_FORMAT.columns)
        )

    def _open(self, line_format: LineFormat) -> RawInput:
        if override_path := self._elsewhere.get(line_format):
            return RawInput.open(self._folder.spark, override_path, line_format)
        return RawInput.in_folder(self._folder, line_format)

    def _read(self, table: Input) -> DataFrame:
        return read_table(table.require(self._folder), table.schema)


def _with_known_size(lookup: DataFrame, raw: RawInput) -> DataFrame:
    """Materialize lookups built from line-numbered text so that Spark can estimate their size.

    Without an estimate, Spark would shuffle all plays to join even a tiny lookup instead of broadcasting it.
    """
    return lookup if isinstance(raw.lines, LineTable) else stage(lookup)
