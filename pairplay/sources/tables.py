"""Input tables of a data folder and their declared schemas.

A data folder stores each input as a Parquet table named ``NAME.parquet``. The four line-based inputs
may instead be a text file or a folder of text files.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pairplay.sources.location import Location

# Only ``pos`` and ``line`` are required; the other columns are read as null if missing.
LINE_SCHEMA = (
    "pos BIGINT, file_name STRING, file_time TIMESTAMP_NTZ, line_no BIGINT, line STRING"
)


@dataclass(frozen=True)
class Input:
    """An input table's name and schema, plus its file or folder name when supplied as text."""

    name: str
    schema: str
    text_name: str | None = None

    def find(self, folder: Location) -> Location | None:
        """Return this input's location in a data folder, or ``None`` if it is missing."""
        names = [f"{self.name}.parquet", self.name, self.text_name]
        return next(
            (folder / name for name in names if name and (folder / name).exists()), None
        )

    def require(self, folder: Location) -> Location:
        """Return this input's location in a data folder, raising ``FileNotFoundError`` if it is missing."""
        location = self.find(folder)
        if location is None:
            raise FileNotFoundError(f"{folder} holds no {self.name}")
        return location

    def locate(self, source: Location) -> Location:
        """Resolve the source of a single-input job, which may be a data folder or the input itself."""
        if location := self.find(source):
            return location
        if not source.exists():
            raise FileNotFoundError(f"{source} does not exist")
        is_data_folder = any(table.find(source) for table in INPUTS.values())
        return self.require(source) if is_data_folder else source


# Text inputs use the conventional file names for these datasets.
PAIR_LINES = Input("pair_lines", LINE_SCHEMA, "linkage")
PLAY_LINES = Input("play_lines", LINE_SCHEMA, "user_artist_data.txt")
ARTIST_LINES = Input("artist_lines", LINE_SCHEMA, "artist_data.txt")
ALIAS_LINES = Input("alias_lines", LINE_SCHEMA, "artist_alias.txt")
PLAY_COUNTS = Input(
    "play_counts", "pos BIGINT, user_id BIGINT, artist_id BIGINT, plays BIGINT"
)
USER_FACTORS = Input("user_factors", "user_id BIGINT, features ARRAY<DOUBLE>")
ARTIST_FACTORS = Input("artist_factors", "artist_id BIGINT, features ARRAY<DOUBLE>")
REQUESTS = Input(
    "lookup_requests",
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, user_id BIGINT, artist_id BIGINT",
)

_LINE_INPUTS = (PAIR_LINES, PLAY_LINES, ARTIST_LINES, ALIAS_LINES)
INPUTS = {
    table.name: table
    for table in (*_LINE_INPUTS, PLAY_COUNTS, USER_FACTORS, ARTIST_FACTORS, REQUESTS)
}


def is_parquet(location: Location) -> bool:
    """Return whether the location is a Parquet file or a folder of Parquet files."""
    return location.name.endswith(".parquet") or location.any_file().endswith(
        ".parquet"
    )


def is_partitioned(location: Location) -> bool:
    """Return whether the table uses Hive-style ``column=value`` partition folders."""
    return "=" in posixpath.dirname(location.any_file())


def read_table(location: Location, schema: str) -> DataFrame:
    """Read a Parquet input table, recursively if unpartitioned, since Spark would silently skip its subfolders."""
    return location.spark.read.schema(schema).parquet(
        location.path, recursiveFileLookup=not is_partitioned(location)
    )
