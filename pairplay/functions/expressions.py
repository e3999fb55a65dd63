"""Helpers for building columns from Spark SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` arguments to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double_literal(value: float) -> str:
    """Return an exact DOUBLE literal. NaN and infinities are supported."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def uniform(seed: int, *keys: str) -> str:
    """Build an expression that hashes the seed and keys to a pseudo-random number strictly between 0 and 1.

    Unlike ``rand``, it is deterministic regardless of partitioning, row order or task retries.
    """
    bits = f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}), 12)"
    return f"(({bits} + 0.5D) / {2**52}D)"
