"""Exploratory jobs for the linkage files: counts, previews and samples."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators import sampling
from pairplay.operators.ingest import PAIR_FORMAT
from pairplay.operators.ranking import top_rows
from pairplay.operators.sampling import DEFAULT_COUNT, DEFAULT_FRACTION, DEFAULT_SEED
from pairplay.plans.lines import RawInput, handle_malformed_lines
from pairplay.sources import records
from pairplay.sources.lines import LineSource
from pairplay.sources.location import Location

# Previews are meant for manual inspection, so cap the number of rows.
PREVIEW_LIMIT = 100

# Parsing drops some lines, so read more leading lines than the preview limit.
_LOOK_AHEAD = 4 * PREVIEW_LIMIT


def count_linkage_rows(
    spark: SparkSession, source: str, *, strict: bool = False
) -> DataFrame:
    """Count the raw lines, broken down into headers, pairs and malformed lines."""
    raw = RawInput.open(spark, source, PAIR_FORMAT)
    handle_malformed_lines(raw, strict=strict, quarantine=None)
    return PAIR_FORMAT.tally(raw.lines.read()).toDF(
        "n_lines", "n_headers", "n_pairs", "n_malformed"
    )


class _Preview:
    """Reads the first rows of a source, falling back to a full scan if the leading lines yield too few."""

    def __init__(self, lines: LineSource):
        self._lines = lines
        self._leading = lines.leading(_LOOK_AHEAD)

    def first(
        self, count: int, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        count = min(count, PREVIEW_LIMIT)
        rows = transform(self._leading)
        return top_rows(
            rows if rows.count() >= count else transform(self._lines.read("pos")),
            ["pos"],
            count,
        )


def first_linkage_row(spark: SparkSession, source: str) -> DataFrame:
    """Return the first ``raw`` line and the first ``parsed`` pair in source order."""
    preview = _Preview(RawInput.open(spark, source, PAIR_FORMAT).lines)
    raw = preview.first(1).selectExpr("'raw' AS kind", "*")
    parsed = preview.first(
        1, partial(PAIR_FORMAT.parse, keep=["pos", "line"])
    ).selectExpr("'parsed' AS kind", "*")
    return raw.unionByName(parsed, allowMissingColumns=True).drop("place")


def preview_raw_lines(
    spark: SparkSession, source: str, *, count: int = DEFAULT_COUNT
) -> DataFrame:
    """Return the first ``count`` raw lines, capped at 100."""
    return _Preview(RawInput.open(spark, source, PAIR_FORMAT).lines).first(count)


def preview_pairs(
    spark: SparkSession,
    source: str,
    *,
    count: int = DEFAULT_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Return the first ``count`` pairs, capped at 100. Optionally write them to ``output`` as an ordered JSON array."""
    pairs = _Preview(RawInput.open(spark, source, PAIR_FORMAT).lines).first(
        count, partial(PAIR_FORMAT.parse, keep=["pos"])
    )
    if output:
        records.PAIR.publish_array(pairs, "place", Location(spark, output))
    return pairs


def sample_raw_lines(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each raw line with probability ``fraction``, regardless of its content."""
    return sampling.bernoulli(
        RawInput.open(spark, source, PAIR_FORMAT).lines.read("pos"), fraction, seed
    )


def sample_raw_lines_with_replacement(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample raw lines with replacement. Each appears ``fraction`` times on average, which may exceed 1."""
    return sampling.poisson(
        RawInput.open(spark, source, PAIR_FORMAT).lines.read("pos"), fraction, seed
    )


def sample_pairs(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Sample each pair with probability ``fraction``. Optionally write the sample to ``output`` as JSON lines.

    Lines are sampled before parsing, so a small sample costs little more than the scan.
    """
    raw = RawInput.open(spark, source, PAIR_FORMAT)
    sample = PAIR_FORMAT.parse(
        sampling.bernoulli(raw.lines.read("pos"), fraction, seed), keep=["pos"]
    )
    handle_malformed_lines(raw, strict=strict, quarantine=quarantine)
    if output:
        records.PAIR.publish(sample, Location(spark, output))
    return sample


def sample_pairs_with_replacement(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Sample pairs with replacement, e.g. for bootstrapping. Each appears ``fraction`` times on average.

    Optionally write the sample to ``output`` as JSON lines. For raw lines, see ``sample_raw_lines_with_replacement``.
    """
    raw = RawInput.open(spark, source, PAIR_FORMAT)
    sample = sampling.poisson(raw.rows("pos"), fraction, seed)
    handle_malformed_lines(raw, strict=strict, quarantine=quarantine)
    if output:
        records.PAIR.publish(sample, Location(spark, output))
    return sample
