"""Name normalization and fuzzy matching. Spark has no built-ins for either step, so both run on Arrow batches."""

import re
import unicodedata

import numpy as np
import pyarrow as pa

_BLANKS = re.compile(r"[ \t]+")

# Odd base of the polynomial hash (mod 2^64), which uses a pattern's characters as coefficients.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# The first value above the Unicode code point range.
_WILDCARD = np.uint64(0x110000)


def plain_spellings(names: pa.Array) -> pa.Array:
    """Normalize names to lowercase NFC and collapse runs of spaces and tabs."""
    spellings = [
        _BLANKS.sub(" ", unicodedata.normalize("NFC", name).lower())
        for name in names.to_pylist()
    ]
    return pa.array(spellings, pa.string())


def wildcard_pattern_hashes(spellings: pa.Array) -> pa.Array:
    """For each spelling, hash every pattern formed by substituting or inserting a single wildcard.

    Two spellings share a pattern if and only if their Levenshtein distance is at most 1. The hashes are
    derived from prefix sums, so the cost is linear even for very long names.
    """
    # The null terminator does not affect the hash and provides a position for a trailing wildcard.
    terminated = [spelling + "\0" for spelling in spellings.to_pylist()]
    characters = (
        np.frombuffer("".join(terminated).encode("utf-32-le"), "<u4").astype(np.uint64)
        + 1
    )
    lengths = np.fromiter(map(len, terminated), np.int64)
    offsets = np.r_[0, np.cumsum(lengths)]
    characters[offsets[1:] - 1] = 0

    starts = np.repeat(offsets[:-1], lengths)
    stops = np.repeat(offsets[1:], lengths)
    powers = _HASH_BASE ** (np.arange(len(characters)) - starts).astype(np.uint64)
    prefix_sums = np.r_[np.uint64(0), np.cumsum(characters * powers)]
    wildcard_prefix = prefix_sums[:-1] - prefix_sums[starts] + _WILDCARD * powers
    replaced = wildcard_prefix + prefix_sums[stops] - prefix_sums[1:]
    inserted = wildcard_prefix + (prefix_sums[stops] - prefix_sums[:-1]) * _HASH_BASE
    patterns = np.delete(
        np.column_stack([inserted, replaced]).ravel(), 2 * offsets[1:] - 1
    )
    return pa.ListArray.from_arrays(
        (2 * offsets - np.arange(len(offsets))).astype(np.int32),
        patterns.view(np.int64),
    )


def blocking_keys(spelling: str) -> str:
    """Build a Spark SQL array of four blocking keys, one per ``quarter`` of the spelling's wildcard patterns.

    The wildcard leaves one half of a pattern unchanged, so spellings that share a pattern also share its key.
    The quarters are substitution in the left or right half, then insertion in the left or right half.
    """
    keys = []
    for length in (f"length({spelling})", f"(length({spelling}) + 1)"):
        keys.append(
            f"xxhash64({length}, 'right', right({spelling}, int({length} - {length} DIV 2)))"
        )
        keys.append(
            f"xxhash64({length}, 'left', left({spelling}, int({length} DIV 2)))"
        )
    return f"array({', '.join(keys)})"


def quarter_patterns(spellings: pa.Array, quarters: pa.Array) -> pa.Array:
    """Return each spelling's ``wildcard_pattern_hashes`` for the given quarter, an index into ``blocking_keys``."""
    patterns = wildcard_pattern_hashes(spellings)
    is_insertion, is_right_half = np.divmod(quarters.to_numpy(), 2)
    lengths = patterns.value_lengths().to_numpy() // 2 + is_insertion
    counts = np.where(is_right_half, lengths - lengths // 2, lengths // 2)
    offsets = np.r_[0, np.cumsum(counts)]
    # Patterns are ordered left to right, alternating between insertion and substitution.
    starts = (
        patterns.offsets.to_numpy()[:-1]
        + 2 * is_right_half * (lengths // 2)
        + 1
        - is_insertion
    )
    indices = np.repeat(starts - 2 * offsets[:-1], counts) + 2 * np.arange(offsets[-1])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), patterns.values.take(indices)
    )
