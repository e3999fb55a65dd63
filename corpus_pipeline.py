"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the data directory. All but the last return the columns of ``documents``.

Every stage processes full texts, returns empty output for empty input, and passes extra columns through
regardless of name, except that mixing drops ``epoch``. The first stage drops null and empty texts; later
stages would treat them as having no words. The second removes duplicate rows, keeping the smallest id among
identical texts and all rows with a null id. A null source is treated as web text, and a null language as
a separate language.
"""

from pyspark.sql import DataFrame, SparkSession

from pairplay.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    queries,
    tables,
)
from pairplay.session import changed_settings
from pairplay.sources.scratch import resolve_output_location, short_lived_stages

# Arrow batches are up to 64 MB by default, and both the JVM and Python hold several copies of each.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Label documents with their detected language, dropping those whose language cannot be identified.

    As the first stage, this also caps the session's Arrow batch size for itself and later stages. ``run``
    restores the setting when it finishes.
    """
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return language.filter_identified(docs, language.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by sharing 80% of their five-word shingles."""
    return near_duplicates.deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in ``sf_dir``."""
    return decontamination.decontaminate(
        docs, tables.read(spark, sf_dir, tables.BENCHMARK)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and upsample underrepresented ones, with one row per document per epoch."""
    return mixing.sample_mixture(docs, queries.training_recipe()).drop("epoch")


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to token files and return each document's location and token id checksum."""
    return queries.pack_documents(docs, output)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``sf_dir``, writing token files to ``output`` or to application-scoped scratch space.

    Intermediate results are materialized as Parquet in the shared directory and read back by the next
    stage, so losing an executor never recomputes an earlier stage.
    """
    docs = tables.read(spark, sf_dir, tables.DOCUMENTS)
    *transform_stages, (_, write) = STAGES
    with changed_settings(spark, {_BATCH_SETTING: _BATCH_BYTES}):
        for _, transform in transform_stages:
            with short_lived_stages(spark):
                docs = resolve_output_location(spark, None).publish_parquet(
                    transform(spark, docs, sf_dir)
                )
        return write(spark, docs, sf_dir, output)
