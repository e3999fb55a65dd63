"""Jobs that run the corpus operators on a data directory with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    create_map,
    expr,
    lit,
    try_element_at,
)

from pairplay.llm import (
    language,
    mixing,
    near_duplicates,
    sharding,
    tables,
    token_files,
    warc,
)
from pairplay.sources.scratch import resolve_output_location, stage

# Sources by domain. Unlisted and null sources default to the web domain.
DOMAINS = {
    "news": ["src8", "src9", "src10", "src11"],
    "forums": ["src12", "src13", "src14", "src15"],
    "books": ["src16", "src17", "src18"],
    "encyclopedia": ["src19"],
}
DOMAIN_WEIGHTS = {
    "web": 0.40,
    "news": 0.17,
    "forums": 0.13,
    "books": 0.18,
    "encyclopedia": 0.12,
}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# DuckDB reference query for ``archive_pages``.
ARCHIVED_PAGES_SQL = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                            1 + (('0x' || substr(sha1(payload), 1 + i // 8 * 10, 10))::BIGINT >> 35 - i % 8 * 5 & 31)]
                        FOR i IN range(32)], '') AS payload_digest,
       if(page_id = holder, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS holder FROM pages)
"""

# DuckDB reference query for ``group_near_duplicates``. Compares every pair of documents that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x20\x09-\x0D]+') AS words
          FROM documents),
shingles AS (SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1])
                                             FOR i IN range(1, greatest(len(words), 2))]) AS shingle
             FROM texts WHERE len(words) > 0),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (SELECT one.doc_id AS here, other.doc_id AS there
          FROM sets AS one JOIN sets AS other USING (shingle)
          GROUP BY here, there, one.size, other.size
          HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, there FROM reached JOIN links ON here = other_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
GROUP BY doc_id, size
"""


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output``, deduplicating payloads, and read back the record metadata."""
    output_dir = resolve_output_location(spark, output)
    warc.archive_pages(tables.read(spark, source, tables.PAGES), output_dir)
    records = warc.describe_records(warc.read_chunks(output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of them. The rest are marked ``held_out``."""
    docs = tables.read(spark, source, tables.DOCUMENTS)
    docs = docs.withColumn("held_out", expr("crc32(string(doc_id)) % 3 <=> 1"))
    model = language.fit(docs.filter("NOT held_out"))
    return language.predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def group_near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 2
) -> DataFrame:
    """Label each document with the smallest id among its exact and near duplicates, and flag the one to keep."""
    settings = near_duplicates.Settings(shingle_words=shingle_words)
    return near_duplicates.find_components(
        tables.read(spark, source, tables.DOCUMENTS), settings
    )


def mix_sources(
    spark: SparkSession, source: str, total_tokens: int | None = None
) -> DataFrame:
    """Sample the training mixture, returning one row per document for each epoch it appears in."""
    docs = tables.read(spark, source, tables.DOCUMENTS)
    sizes = docs.select(
        "doc_id",
        _domain().alias("domain"),
        "lang",
        "source",
        mixing.word_count().alias("n_tokens"),
    )
    return mixing.sample_mixture(
        stage(sizes), training_recipe(total_tokens), col("n_tokens")
    )


def shard_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the documents to ``output`` in shards of at most ``max_bytes``, and read back their shard assignments."""
    docs = tables.read(spark, source, tables.DOCUMENTS)
    output_dir = resolve_output_location(spark, output)
    shards = sharding.write_shards(docs, output_dir, max_bytes)
    shards = shards.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    assignments = sharding.read_shards(output_dir).select(
        "doc_id", sharding.row_bytes(docs).alias("n_bytes"), "shard"
    )
    return assignments.join(shards, "shard").select(
        "doc_id", "n_bytes", *shards.columns
    )


def pack_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files in ``output``, and read back each document's offset, length and checksum."""
    return pack_documents(tables.read(spark, source, tables.DOCUMENTS), output)


def pack_documents(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like ``pack_tokens``, for a DataFrame. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_json = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    output_dir = resolve_output_location(docs.sparkSession, output)
    token_files.write_tokens(
        docs, output_dir, tokenizer_json, end_id=END_ID, by_word=True
    )
    return token_files.read_documents(output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def training_recipe(total_tokens: int | None = None) -> mixing.Recipe:
    """Weight by domain, then language, then equally by source. Defaults to 90% of corpus tokens, in at most two epochs."""
    levels = [
        mixing.Level(_domain(), DOMAIN_WEIGHTS),
        mixing.Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.Level("source"),
    ]
    return mixing.Recipe(levels, total_tokens, share=0.9, max_epochs=2)


def _domain() -> Column:
    pairs = [
        lit(name)
        for domain, sources in DOMAINS.items()
        for source in sources
        for name in (source, domain)
    ]
    return coalesce(try_element_at(create_map(*pairs), col("source")), lit("web"))
