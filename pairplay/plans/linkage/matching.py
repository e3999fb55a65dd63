"""Jobs that deduplicate pairs across deliveries and cluster matched records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairplay.functions.expressions import double_literal
from pairplay.operators import bridges, clusters, pair_versions, score_analysis
from pairplay.operators.ingest import PAIR_FORMAT
from pairplay.plans.lines import NewFiles, RawInput, read_pairs, handle_malformed_lines
from pairplay.session import run_concurrently
from pairplay.sources.keyed_table import KeyedTable
from pairplay.sources.lines import ORIGIN_COLUMNS
from pairplay.sources.scratch import resolve_output_location, short_lived_stages, stage


def repeated_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate record pairs and report whether their versions conflict."""
    return pair_versions.find_duplicate_pairs(read_pairs(spark, source))


def upsert_latest_pairs(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    loads: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Upsert the latest version of each record pair into ``output/latest_pairs``.

    New files are applied in up to ``loads`` atomic batches. An interrupted run leaves the table at its
    last committed batch, and the next run resumes from there. Versions are compared by file timestamp,
    so a late-arriving file never overwrites a newer version and batch order does not matter.
    """
    output_dir = resolve_output_location(spark, output)
    key_cols = ["low_id", "high_id"]
    table = KeyedTable(
        output_dir / "latest_pairs",
        pair_versions.VERSION_SCHEMA,
        key_cols,
        pair_versions.newest_versions,
    )
    new_files = NewFiles(source, PAIR_FORMAT, table, loads)
    if new_files:
        handle_malformed_lines(
            new_files.together(), strict=strict, quarantine=output_dir / "quarantine"
        )
        new_files.load(pair_versions.as_versions, *ORIGIN_COLUMNS)
    return new_files.input.lines.with_current_pos(table.read()).drop(
        "file_time", "text_file"
    )


def match_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group records into one cluster per person using the connected components of the match graph."""
    return clusters.match_clusters(read_pairs(spark, source))


def update_match_clusters(
    spark: SparkSession, source: str, *, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Incrementally update ``output/clusters`` with the files that arrived since the last run.

    The stored result is equivalent to running ``match_clusters`` on all files so far. Processed files are
    not reread, and clusters unaffected by new matches are left unchanged.
    """
    output_dir = resolve_output_location(spark, output)
    table = KeyedTable(
        output_dir / "clusters",
        clusters.MEMBER_SCHEMA,
        ["record_id"],
        clusters.latest_members,
    )
    new_files = NewFiles(source, PAIR_FORMAT, table)
    if new_files:
        handle_malformed_lines(
            new_files.together(), strict=strict, quarantine=output_dir / "quarantine"
        )
        new_files.load(
            partial(clusters.changed_members, table.read())
            if table.versions()
            else clusters.match_clusters
        )
    return table.read()


def link_records(
    spark: SparkSession, source: str, *, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Assign each record a person id using the total-score threshold that best reproduces the match labels.

    Each record's predicted cluster is compared with the one derived from the labels. The result, including
    the chosen ``threshold``, is written to ``output/persons`` and rejected lines to ``output/quarantine``.
    """
    output_dir = resolve_output_location(spark, output)
    persons_location = output_dir / "persons"
    persons_location.require_absent()
    raw = RawInput.open(spark, source, PAIR_FORMAT)
    with short_lived_stages(spark):
        handle_malformed_lines(raw, strict=strict, quarantine=output_dir / "quarantine")
        pairs = stage(raw.rows())
        threshold = double_literal(score_analysis.find_best_threshold(pairs))
        predictions = pairs.selectExpr(
            "id1", "id2", f"{score_analysis.SCORE_TOTAL} >= {threshold} AS matched"
        )
        predicted_clusters, labeled_clusters = run_concurrently(
            spark, [partial(clusters.match_clusters, df) for df in (predictions, pairs)]
        )
        comparison = clusters.compare_clusters(predicted_clusters, labeled_clusters)
        return persons_location.publish_parquet(
            comparison.selectExpr(
                "record_id", f"{threshold} AS threshold", *comparison.columns[1:]
            )
        )


def cluster_bridges(spark: SparkSession, source: str) -> DataFrame:
    """List bridges (matches whose removal would split a cluster) for review, with the records on each side."""
    return bridges.find_bridges(read_pairs(spark, source))


def cluster_contradictions(spark: SparkSession, source: str) -> DataFrame:
    """List pairs labeled as non-matches whose records are in the same cluster, for manual review."""
    return clusters.find_contradictions(read_pairs(spark, source, "pos"))


def cluster_cohesion(spark: SparkSession, source: str) -> DataFrame:
    """Measure each cluster's cohesion to detect false merges caused by sparse match chains or placeholder records."""
    return clusters.compute_cluster_cohesion(read_pairs(spark, source))
