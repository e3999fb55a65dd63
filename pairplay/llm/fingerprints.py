"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

A FracMinHash sketch (Irber et al., 2022) grows with its text, and whether a shingle is sampled does not
depend on the text containing it. The sketch of a union is therefore the union of the sketches. Unlike
with fixed-size sketches, containment estimates stay accurate when the texts differ greatly in length.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    array_union,
    arrow_udf,
    coalesce,
    count,
    explode,
    explode_outer,
    lit,
    size,
    to_json,
    try_divide,
)

from pairplay.llm.batches import lengths_to_offsets, slice_by_text_size
from pairplay.llm.words import HASH_RANGE, shingle_sets
from pairplay.skew import skew_join


def compute_sketch(
    text: str | Column, scale: int = 8, shingle_words: int = 5
) -> Column:
    """Return the sorted hashes of about ``1 / scale`` of the distinct word shingles in the full text.

    Ignores ASCII case and whitespace differences. A text shorter than ``shingle_words`` forms a single
    shingle. The sketch is empty if the text is null or has no words, and may be empty for very short texts.
    """
    threshold = _hash_threshold(scale)

    @arrow_udf("array<bigint>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        batches = slice_by_text_size([pa.record_batch({"text": texts})])
        sketches = [
            hashes
            for batch in batches
            for hashes in shingle_sets(batch["text"], shingle_words, threshold)
        ]
        offsets = lengths_to_offsets([len(hashes) for hashes in sketches]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.zeros(0, np.int64), *sketches])
        )

    return scaled_sketch(text)


def add_sketches(docs: DataFrame, scale: int = 8, shingle_words: int = 5) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``, replacing any existing column with that name."""
    return docs.withColumn("sketch", compute_sketch("text", scale, shingle_words))


def sketch_to_json(sketch: Column) -> Column:
    """Serialise a sketch as a JSON array. Two results are equal if and only if the sketches are equal."""
    return to_json(sketch)


def merge_sketches(*sketches: Column) -> Column:
    """Return the sorted union of sketches computed at the same scale."""
    return array_sort(reduce(array_union, sketches))


def downsample_sketch(sketch: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` so it can be compared with sketches computed at that scale."""
    return F.filter(sketch, lambda value: value <= _hash_threshold(scale) - 1)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles present in ``reference``; null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Identical sketches score 1, even if they are empty."""
    similarity = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(similarity, lit(1.0))


def build_collection_sketch(sketched_docs: DataFrame) -> DataFrame:
    """Build the sketch of a whole collection, with one row per ``hash`` because it grows with the collection."""
    return sketched_docs.select(explode("sketch").alias("hash")).distinct()


def collection_containment(
    sketched_docs: DataFrame, collection: DataFrame
) -> DataFrame:
    """Return ``doc_id, n_hashes, containment`` for each document against a ``build_collection_sketch`` result.

    Rows with the same id, including null, are aggregated together. Containment is null for an empty sketch.
    """
    hashes = sketched_docs.select("doc_id", explode_outer("sketch").alias("hash"))
    joined = skew_join(
        hashes,
        collection.select("hash", lit(True).alias("is_held")),
        "hash",
        "left",
        costly=True,
    )
    match_ratio = try_divide(count("is_held"), count("hash"))
    return joined.groupBy("doc_id").agg(
        count("hash").alias("n_hashes"), match_ratio.alias("containment")
    )


def _hash_threshold(scale: int) -> int:
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    return HASH_RANGE // scale
