"""Schemas and a reader for the corpus tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pairplay.sources.location import Location
from pairplay.sources.tables import Input, read_table

DOCUMENTS = Input(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
PAGES = Input("pages", "page_id BIGINT, url STRING, html STRING")
# ``answer`` is optional and reads as null if the column is missing.
BENCHMARK = Input("benchmark", "item_id BIGINT, text STRING, answer STRING")
CONVERSATIONS = Input(
    "conversations", "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
)


def read(spark: SparkSession, source: str, table: Input) -> DataFrame:
    """Read a table from the data folder ``source`` using its declared schema."""
    return read_table(table.require(Location(spark, source)), table.schema)
