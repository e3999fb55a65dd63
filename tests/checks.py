"""Helpers for comparing job results with reference SQL and with each other."""

import math
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession

from pairplay.jobs import JOBS
from pairplay.plans.definitions import load_sql_definitions
from tests.datasets import SCHEMAS

DEFINITIONS = load_sql_definitions()

# Non-default job options that the reference SQL assumes.
_REFERENCE_OPTIONS = {
    "preview_raw_lines": {"count": 250},
    "preview_pairs": {"count": 50},
}


def run_with_reference_options(
    spark: SparkSession, name: str, folder: str
) -> DataFrame:
    return JOBS[name](spark, folder, **_REFERENCE_OPTIONS.get(name, {}))


@cache
def defined_table(name: str, folder: str):
    """Run the named SQL definition against a data folder in DuckDB and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if table in DEFINITIONS[name]:
                conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(DEFINITIONS[name]).to_arrow_table()


def get_reference_rows(name: str, folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in defined_table(name, folder).to_pylist()]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = (
        collect_sorted(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    assert len(actual_rows) == len(expected)
    for row, expected_row in zip(actual_rows, sorted(expected, key=_sort_key)):
        assert _is_close(row, expected_row), f"{row} != {expected_row}"


def within_sampling_error(observed: float, expected: float) -> bool:
    return abs(observed - expected) <= 5 * math.sqrt(expected) + 5


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by exact values first, so that floating-point rounding cannot reorder rows that have a key."""
    return repr([value for value in row if not isinstance(value, (float, list))]), repr(
        row
    )


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
