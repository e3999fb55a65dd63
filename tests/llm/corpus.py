"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairplay.llm.tables import DOCUMENTS
from pairplay.session import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "id",
        "doc",
        "row",
        "key",
        "path",
        "salt",
        "count",
        "group",
        "label",
        "size",
        "slot",
        "bucket",
        "whole",
    ),
    *(
        "kept",
        "score",
        "leak",
        "text_hash",
        "n_bytes",
        "n_tokens",
        "features",
        "message",
        "a.b `c`",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "oNE",
    "12 345 !!!",
    "nul\x00byte nul\x00 nul",
    "École ÉCOLE école\u00a0libre\u2028ΟΔΟΣ İ e\u0301 🎵🎵 語言",
    "exactly8 exactly8_ sixteen_bytes_16 sixteen_bytes_16_ " + "x" * 1000,
]


def generate_words(seed: int, length: int) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    return [_make_word(int(20_000 ** rng.random())) for _ in range(length)]


def replace_random_words(words: list[str], n_replacements: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``n_replacements`` randomly chosen words replaced."""
    rng, result = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), n_replacements):
        result[position] = _make_word(rng.randrange(20_000, 10**6))
    return result


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs from 0 unless ``ids`` is given."""
    id_text_pairs = zip(ids or range(len(texts)), texts, strict=True)
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in id_text_pairs
    ]
    return create_small_df(spark, rows, DOCUMENTS.schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_conflicting_columns(
    df: DataFrame, replaced: tuple[str, ...] = ()
) -> bool:
    rows = df.collect()
    return bool(rows) and all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced
    )


def _make_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[i % 5]
        for i, digit in enumerate(str(word_id))
    )
