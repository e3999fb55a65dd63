"""Profile the completeness and distribution of each score, overall and per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairplay.operators import profiling, sampling
from pairplay.operators.ingest import PAIR_FORMAT
from pairplay.operators.scores import ALL_SCORE_INDEXES
from pairplay.plans.lines import NewFiles, RawInput, read_pairs, handle_malformed_lines
from pairplay.session import run_concurrently
from pairplay.sources import records
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.scratch import resolve_output_location, stage


def profile_linkage_files(
    spark: SparkSession, source: str, *, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Profile all nine scores in the linkage files, then validate and publish the profile.

    The pair count is computed independently as total lines minus headers and malformed lines. The job
    fails unless each score's non-null and null counts add up to it. The profile is written to
    ``output/profile.json`` as an array in score order, and rejected lines to ``output/quarantine``.
    """
    output_dir = resolve_output_location(spark, output)
    report_location = output_dir / "profile.json"
    report_location.require_absent()
    raw = RawInput.open(spark, source, PAIR_FORMAT)

    def count_pairs() -> int:
        unparseable = raw.stored_faulty()
        handle_malformed_lines(
            unparseable, strict=strict, quarantine=output_dir / "quarantine"
        )
        return raw.lines.count() - unparseable.lines.count()

    n_pairs, profile = run_concurrently(
        spark, [count_pairs, lambda: stage(profiling.profile(raw.rows()))]
    )
    profiling.validate_profile_counts(profile, n_pairs)
    records.SCORE_PROFILE.publish_array(profile, "score_index", report_location)
    return profile.selectExpr("*", f"{n_pairs}L AS n_pairs")


def score_stats_report(
    spark: SparkSession,
    source: str,
    *,
    indexes: Sequence[int] = ALL_SCORE_INDEXES,
    detailed: bool = False,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Return statistics and a text summary for the non-null scores at the zero-based ``indexes``.

    If ``detailed`` is set, the text also includes the sum of squares and the number of missing values.
    """
    raw = RawInput.open(spark, source, PAIR_FORMAT)
    report = profiling.summarize(raw.rows(), indexes, detailed)
    handle_malformed_lines(raw, strict=strict, quarantine=quarantine)
    return report


def profile_by_file(spark: SparkSession, source: str) -> DataFrame:
    """Profile every score separately for each input file."""
    return _profile_by_file(read_pairs(spark, source, "file_name"))


def _profile_by_file(pairs: DataFrame) -> DataFrame:
    return profiling.profile(pairs, by=["file_name"])


def merge_profiles(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Store one profile per file in ``output`` and merge them into the overall profile.

    Runs are incremental: only unprocessed files are profiled, so cost scales with the new data.
    """
    schema = f"file_name STRING, score_index INT, {profiling.STATS_SCHEMA}"
    # Each file is profiled only once, so there are no key conflicts to resolve.
    profile_table = KeyedTable(
        resolve_output_location(spark, output),
        schema,
        ["file_name"],
        combine=lambda profiles: profiles,
    )
    NewFiles(source, PAIR_FORMAT, profile_table).load(_profile_by_file, "file_name")
    return profiling.merge(profile_table.read()).withColumnRenamed("n_parts", "n_files")


def profile_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare each file's null rates and means with the overall profile to detect drift in a provider's scoring."""
    return profiling.compute_drift(stage(profile_by_file(spark, source)))


def approx_score_quantiles(
    spark: SparkSession,
    source: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of every score over all pairs, in a single pass without sorting."""
    return profiling.estimate_quantiles(read_pairs(spark, source), percents)


def sampled_score_profile(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = 0.1,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Estimate each score's mean and null rate from a random sample, parsing only the sampled lines."""
    sample = sampling.bernoulli(
        RawInput.open(spark, source, PAIR_FORMAT).lines.read("pos"), fraction, seed
    )
    return profiling.estimate_means(PAIR_FORMAT.parse(sample))
