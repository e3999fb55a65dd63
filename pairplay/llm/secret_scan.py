"""Secret scanning: permissive regexes find candidates, and a random forest filters out the false positives.

A finding is a ``candidate`` with the text ``before`` and ``after`` it and its document's ``path``. The
classifier is trained on labelled findings, using length, character transitions, dictionary coverage,
path and neighbouring words as features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pairplay.llm.batches import Batches, to_record_batch, slice_by_text_size
from pairplay.llm.findings import join_findings
from pairplay.llm.secret_features import FeatureExtractor, find_candidates
from pairplay.sources.scratch import short_lived_stages, stage

_FINDING_COLUMNS = ("candidate", "before", "after", "path")
_CANDIDATE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "text_hash", "start", "length"), pa.int64()),
        **dict.fromkeys(("rule", *_FINDING_COLUMNS), pa.string()),
    }
)
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class Settings:
    """Random forest settings. ``sample_size`` caps the number of labelled findings used for training."""

    trees: int = 40
    depth: int = 10
    sample_size: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class Model:
    forest: RandomForestClassificationModel | None
    dictionary: Sequence[str]


def common_words(docs: DataFrame, count: int = 20_000) -> list[str]:
    """Return the corpus's most frequent words of 4 to 12 ASCII letters, lowercased, as a dictionary for ``fit``."""
    words = docs.select(
        explode(regexp_extract_all("text", lit(r"\b[A-Za-z]{4,12}+\b"), 0)).alias(
            "word"
        )
    )
    counts = stage(
        words.groupBy(lower("word").alias("word")).agg(F.count("*").alias("n"))
    )
    # Filter by the cutoff frequency first; otherwise every partition would send its own top words.
    n_more_frequent = F.sum("count").over(Window.orderBy(desc("n"))) - col("count")
    top_frequencies = (
        counts.groupBy("n")
        .count()
        .withColumn("commoner", n_more_frequent)
        .where(col("commoner") < count)
    )
    frequent_words = counts.where(
        col("n") >= lit(top_frequencies.agg(F.min("n")).first()[0])
    )
    return [
        row.word
        for row in frequent_words.orderBy(desc("n"), "word").limit(count).collect()
    ]


def extract_candidates(docs: DataFrame, path: str | Column = "path") -> DataFrame:
    """Extract findings from each full ``text``, with ``doc_id``, ``text_hash``, ``rule``, ``start`` and ``length``.

    Offsets are zero-based and in code points. Null or empty text has no findings, and duplicate rows
    produce duplicate findings.
    """
    path = col(path) if isinstance(path, str) else path
    columns = [
        col("doc_id").cast("bigint"),
        xxhash64("text"),
        "text",
        path.cast("string"),
    ]
    texts = docs.select(*columns).toDF("doc_id", "text_hash", "text", "path")
    return texts.mapInArrow(
        _extract_candidate_batches, from_arrow_schema(_CANDIDATE_SCHEMA)
    )


def fit(
    labelled: DataFrame, dictionary: Sequence[str], settings: Settings = Settings()
) -> Model:
    """Train the random forest on findings labelled with ``is_secret``.

    Null fields are treated as empty strings, and duplicate and unlabelled findings are dropped.
    If no training examples remain, the model classifies every candidate as a secret.
    """
    rows = labelled.where("is_secret IS NOT NULL").select(
        *_FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
    )
    sample = (
        rows.distinct()
        .orderBy(xxhash64(lit(settings.seed), *rows.columns))
        .limit(settings.sample_size)
    )
    classifier = RandomForestClassifier(
        numTrees=settings.trees, maxDepth=settings.depth, seed=settings.seed
    )
    with short_lived_stages(labelled.sparkSession):
        examples = stage(
            sample.select(_feature_vector(dictionary).alias("features"), "label")
        )
        return Model(
            None if examples.isEmpty() else classifier.fit(examples), dictionary
        )


def classify(findings: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Add or overwrite the predicted ``probability`` and ``is_secret``, which is true at or above the threshold."""
    scored = findings.withColumn("probability", lit(1.0))
    if model.forest:
        with_features = findings.select(
            struct("*").alias("finding"),
            _feature_vector(model.dictionary).alias("features"),
        )
        # A forest trained without positive examples only outputs a probability for class 0.
        probability = F.round(
            coalesce(get(vector_to_array("probability"), 1), lit(0.0)), 4
        )
        scored_finding = (
            col("finding").withField("probability", probability).alias("finding")
        )
        scored = (
            model.forest.transform(with_features)
            .select(scored_finding)
            .select("finding.*")
        )
    return scored.withColumn("is_secret", col("probability") >= threshold)


def scan(
    docs: DataFrame, model: Model, path: str | Column = "path", threshold: float = 0.5
) -> DataFrame:
    """Extract and classify every candidate, exposing only a ``preview`` of its first characters."""
    predictions = classify(extract_candidates(docs, path), model, threshold)
    preview = expr("left(candidate, int(least(length DIV 4, 4))) || '...'")
    return predictions.withColumn("preview", preview).drop(*_FINDING_COLUMNS)


def redact(
    docs: DataFrame, predictions: DataFrame, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace the secrets that ``scan`` found in ``text`` with ``marker``, preserving all rows and columns."""
    spans = array_sort(
        collect_set(expr("struct(int(start) AS start, int(start + length) AS stop)"))
    )
    secrets = (
        predictions.where("is_secret")
        .groupBy("doc_id", "text_hash")
        .agg(spans.alias("places"))
    )
    segments_sql = """zip_with(array_prepend(places.stop, 0), array_append(places.start, length(doc.text)),
                          (begin, end) -> substring(doc.text, begin + 1, end - begin))"""
    text = coalesce(array_join(expr(segments_sql), marker), col("doc.text"))
    redacted = col("doc").withField("text", text).alias("doc")
    return join_findings(docs, secrets, "left").select(redacted).select("doc.*")


def _extract_candidate_batches(batches: Batches) -> Batches:
    for batch in slice_by_text_size(batches):
        rows = []
        for doc_id, text_hash, text, path in zip(
            *batch.to_pydict().values(), strict=True
        ):
            for start, stop, rule in find_candidates(text):
                before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                after = text[stop : stop + _CONTEXT_CHARACTERS]
                rows.append(
                    (
                        doc_id,
                        text_hash,
                        start,
                        stop - start,
                        rule,
                        text[start:stop],
                        before,
                        after,
                        path,
                    )
                )
        yield to_record_batch(rows, _CANDIDATE_SCHEMA)


def _feature_vector(dictionary: Sequence[str]) -> Column:
    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        extractor = FeatureExtractor(dictionary)
        for columns in batches:
            findings = zip(
                *(column.fill_null("").to_pylist() for column in columns), strict=True
            )
            yield pa.array(
                [extractor.describe(*finding) for finding in findings],
                pa.list_(pa.float64()),
            )

    return array_to_vector(extract_features(*_FINDING_COLUMNS))
