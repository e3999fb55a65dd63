"""Spark SQL expressions that validate and parse the fields of delimited text.

Spark's casts are more permissive than the file formats (padded ids, ``yes`` for true, ``inf``), so every
conversion has a matching validator. Conversions return null instead of raising, which keeps them
safe when the optimizer reorders them.
"""

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"\A(?i:true|false)\z"

# Sentinel values for a missing score.
_MISSING = "('?', 'NaN')"

# The space and all control characters below it, U+0000 to U+0020.
_PADDING = f"CAST(X'{bytes(range(0x21)).hex()}' AS STRING)"


def field_at(text: str, separator: str, index: int) -> str:
    """Extract the field at a zero-based index without splitting the whole string. The field must exist."""
    prefix = f"substring_index({text}, '{separator}', {index + 1})"
    return f"substring_index({prefix}, '{separator}', -1)" if index else prefix


def is_integer(text: str) -> str:
    """Check whether the text is a signed 32-bit integer: an optional sign followed by ASCII digits."""
    return f"({text} RLIKE r'{_INTEGER}' AND try_cast({text} AS INT) IS NOT NULL)"


def to_integer(text: str) -> str:
    """Cast the text to BIGINT so that sums do not overflow."""
    return f"try_cast({text} AS BIGINT)"


def is_score(text: str) -> str:
    """Check whether the text is a missing-score sentinel or a finite decimal number."""
    is_finite = f"abs(try_cast({text} AS DOUBLE)) < CAST('inf' AS DOUBLE)"
    return f"({text} IN {_MISSING} OR ({text} RLIKE r'{_DECIMAL}' AND {is_finite}))"


def to_score(text: str) -> str:
    """Cast the score to DOUBLE, or null if it is missing."""
    return f"IF({text} IN {_MISSING}, NULL, try_cast({text} AS DOUBLE))"


def is_boolean(text: str) -> str:
    """Check whether the text is ``true`` or ``false``, ignoring ASCII case."""
    return f"({text} RLIKE r'{_BOOLEAN}')"


def to_boolean(text: str) -> str:
    """Convert the text to BOOLEAN. The two valid values differ in length, so no case folding is needed."""
    return f"(octet_length({text}) = {len('true')})"


def trimmed(text: str) -> str:
    """Strip leading and trailing spaces and control characters. Non-ASCII spaces are preserved."""
    return f"btrim({text}, {_PADDING})"
