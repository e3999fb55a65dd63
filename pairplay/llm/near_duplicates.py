"""Cluster near-duplicate documents using a multi-index Hamming join on b-bit MinHash signatures.

A signature is a sequence of symbols, each a few bits of one MinHash (Li and Koenig, 2010), split into chunks.
If two signatures differ in fewer than ``chunks * (chunk_errors + 1)`` symbols, then by the pigeonhole
principle some chunk differs in at most ``chunk_errors`` (Norouzi, Punjani and Fleet, 2012). Every chunk
is therefore indexed once for each way to wildcard that many symbols, so all such pairs share a bucket.

Exact duplicates are collapsed first. Signatures within the Hamming radius are then linked in each bucket,
and only the texts of these candidates are shuffled for verification against the full shingle sets.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from pairplay.functions.expressions import named_columns
from pairplay.llm import linking
from pairplay.llm.batches import Batches, lengths_to_offsets, slice_by_text_size
from pairplay.llm.fingerprints import compute_sketch
from pairplay.llm.linking import MatchFunction, find_spanning_edges
from pairplay.llm.words import shingle_sets
from pairplay.operators.clusters import linked_records
from pairplay.skew import broadcast_if_small, find_hot_keys, skew_join
from pairplay.sources.scratch import stage

_SIGNATURE_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>"

# A chunk is packed into a BIGINT with one symbol per low byte. The high bytes are reserved for a tag.
_MAX_CHUNK_LENGTH = 6
_TAG_SHIFT = 8 * _MAX_CHUNK_LENGTH
_MAX_CHUNKS = 128
_SYMBOL_MULTIPLIER = np.uint32(0x9E3779B1)

# A bucket is hot if its member count exceeds this fraction of the maximum block size.
_HOT_BUCKET_FRACTION = 1 / 128


@dataclass(frozen=True)
class Settings:
    """Near-duplicate settings. Documents match if their shingles' Jaccard similarity is at least ``percent``.

    With the default signature, the false negative rate is 1 in 9,000 at exactly 80% similarity and 1 in
    35 million at 85%. Settings that would miss over 1% of pairs at ``percent`` are rejected: a lower
    ``percent`` requires shorter chunks or more errors per chunk.
    """

    shingle_words: int = 5
    percent: int = 80
    symbol_bits: int = 8
    chunks: int = 24
    chunk_symbols: int = 6
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.symbol_bits <= 8
            and 0 <= self.chunk_errors < self.chunk_symbols <= _MAX_CHUNK_LENGTH
        ):
            raise ValueError(
                f"a chunk has up to {_MAX_CHUNK_LENGTH} symbols of 1 to 8 bits, and fewer errors than that"
            )
        if not (1 <= self.chunks <= _MAX_CHUNKS and self.shingle_words >= 1):
            raise ValueError(
                f"a signature has 1 to {_MAX_CHUNKS} chunks, and a shingle at least one word"
            )
        if self.miss_probability(self.percent / 100) > 0.01:
            raise ValueError(
                f"a radius of {self.radius} symbols is too small for a similarity of {self.percent}%"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity falls outside the Hamming radius."""
        n = self.chunks * self.chunk_symbols
        p = (1 - similarity) * (1 - 0.5**self.symbol_bits)
        return sum(
            comb(n, k) * p**k * (1 - p) ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )


def find_components(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every input row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it is the row's
    own id. Null texts and texts without words match nothing. Rows that share an id count as one document,
    with the matches of all their texts. Rows with a null id are kept and have a null ``component_id``.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = stage(
        texts.mapInArrow(
            partial(_compute_signature_batches, settings), _SIGNATURE_SCHEMA
        )
    )
    valid_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    dedup_aggs = named_columns(
        id="min(doc_id)",
        n_copies="count(*)",
        n_bytes="max(n_bytes)",
        signature="first(signature)",
    )
    unique_docs = stage(valid_docs.groupBy("digest").agg(*dedup_aggs))
    canonical_ids = unique_docs.filter("n_copies > 1").selectExpr("digest", "id AS id1")
    exact_edges = skew_join(
        valid_docs.selectExpr("digest", "doc_id AS id2"), canonical_ids, "digest"
    ).select("id1", "id2")

    buckets = _prune_hot_buckets(
        find_candidate_buckets(unique_docs, settings), texts, settings
    )
    candidates = linked_records(hamming_links(buckets, unique_docs, settings)).toDF(
        "id", "group", "size"
    )
    candidates = _prune_hot_buckets(
        stage(candidates.join(unique_docs, "id").select("group", "id", "n_bytes")),
        texts,
        settings,
    )
    verified_edges = find_spanning_edges(
        candidates,
        _materialize_texts(candidates, texts),
        partial(_build_text_matcher, settings),
    )

    components = linked_records(verified_edges.union(stage(exact_edges))).selectExpr(
        "record_id AS doc_id", "cluster_id"
    )
    return signatures.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(cluster_id, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def deduplicate(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the documents that ``find_components`` marks as kept, with all columns and one row per non-null id."""
    id_counts = (
        find_components(docs, settings)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = stage(id_counts.filter("NOT kept OR count > 1"))
    keyed_docs = docs.select("doc_id", "text", struct("*").alias("doc"))
    deduped = keyed_docs.join(
        broadcast_if_small(duplicates.select("doc_id"), duplicates.count()),
        "doc_id",
        "left_anti",
    ).select("doc")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if n_repeated := repeated_ids.count():
        versions = keyed_docs.join(
            broadcast_if_small(repeated_ids, n_repeated), "doc_id", "left_semi"
        )
        canonical_doc = min_by("doc", struct("text", to_json("doc"))).alias("doc")
        deduped = deduped.union(
            versions.groupBy("doc_id").agg(canonical_doc).select("doc")
        )
    return deduped.select("doc.*")


def hamming_links(
    buckets: DataFrame, signatures: DataFrame, settings: Settings
) -> DataFrame:
    """Return spanning edges ``id1, id2`` that connect every pair of bucket members within the Hamming radius."""
    members = buckets.withColumn("n_bytes", lit(8 * settings.chunks))
    return find_spanning_edges(
        members,
        signatures.select("id", "signature"),
        partial(_build_signature_matcher, settings),
    )


def find_candidate_buckets(signatures: DataFrame, settings: Settings) -> DataFrame:
    """Bucket ``id, signature`` rows in one shuffle and return ``group, id`` for buckets with multiple members.

    Each chunk is shuffled once per mask from ``_routing_masks``, and wildcards are expanded afterwards. Near
    duplicates collide in dozens of buckets, so buckets are deduplicated by a hash of their member ids.
    Hot routing keys are salted across all tasks instead, and all their buckets are kept under their own keys.
    """
    routes = _routing_masks(settings)
    route_masks_sql = ", ".join(f"{mask}L" for mask in routes)
    wildcard_masks_sql = ", ".join(
        f"array({', '.join(f'{wildcard}L' for wildcard in masks)})"
        for masks in routes.values()
    )
    tag_sql = f"shiftleft(bigint(chunk_no * {len(routes)} + route_no), {_TAG_SHIFT})"
    chunks = (
        signatures.selectExpr("id", "posexplode(signature) AS (chunk_no, chunk)")
        .selectExpr("*", f"posexplode(array({route_masks_sql})) AS (route_no, mask)")
        .selectExpr(
            "id", f"{tag_sql} | (chunk & mask) AS route", "chunk & ~mask AS rest"
        )
    )
    hot_keys = find_hot_keys(chunks, "route")
    if hot_keys is None:
        chunks = chunks.repartition("route").withColumn("salt", lit(None))
        bucket_window = Window.partitionBy("route", "key")
    else:
        chunks = chunks.join(broadcast(hot_keys), expr("route = hot_key"), "left")
        chunks = chunks.selectExpr(
            "id", "route", "rest", "IF(hot_key IS NULL, NULL, id) AS salt"
        )
        chunks = chunks.repartition("route", "salt")
        bucket_window = Window.partitionBy("route", "salt", "key")

    wildcard_sql = f"explode(array({wildcard_masks_sql})[int(shiftright(route, {_TAG_SHIFT}) % {len(routes)})])"
    return stage(
        chunks.withColumn("blank", expr(wildcard_sql))
        .withColumn("key", expr("xxhash64(route, blank, rest & ~blank)"))
        .withColumns(
            {
                "size": count("*").over(bucket_window),
                "name": bit_xor(xxhash64("id")).over(bucket_window),
            }
        )
        .filter("size > 1 OR salt IS NOT NULL")
        .selectExpr("IF(salt IS NULL, name, key) AS group", "id")
        .distinct()
    )


def _materialize_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the texts for ``ids``, which must already be distinct and materialized."""
    return stage(
        texts.toDF("id", "text").join(
            broadcast_if_small(ids.select("id"), ids.count()), "id", "left_semi"
        )
    )


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Remove members of hot buckets that cannot match any other member of their bucket.

    Pages built from one template share buckets without being duplicates and would need pairwise comparison.
    Shingles that occur in no other hot bucket member put an upper bound on a document's similarity.
    Finding them requires a scan of the texts, so pruning is skipped if every bucket fits in one block.
    """
    hot_buckets = stage(
        members.groupBy("group")
        .count()
        .filter(col("count") > linking.BLOCK_MEMBERS * _HOT_BUCKET_FRACTION)
    )
    if hot_buckets.filter(col("count") > linking.BLOCK_MEMBERS).isEmpty():
        return members
    hot_members = stage(skew_join(members, hot_buckets, "group", "left_semi"))
    hot_texts = _materialize_texts(stage(hot_members.select("id").distinct()), texts)
    doc_shingles = stage(
        hot_texts.select(
            "id", compute_sketch("text", 1, settings.shingle_words).alias("shingles")
        )
    )
    by_shingle = doc_shingles.selectExpr("id", "explode(shingles) AS shingle").groupBy(
        "shingle"
    )
    unique_counts = (
        by_shingle.agg(*named_columns(n="count(*)", id="min(id)"))
        .filter("n = 1")
        .groupBy("id")
        .count()
    )
    doc_stats = (
        doc_shingles.groupBy("id")
        .agg(*named_columns(size="min(size(shingles))", n_texts="count(*)"))
        .join(unique_counts, "id", "left")
        .selectExpr("id", "size", "IF(n_texts = 1, coalesce(count, 0), 0) AS n_own")
    )
    member_stats = stage(hot_members.join(doc_stats, "id"))
    min_sizes = stage(
        member_stats.groupBy("group").agg(*named_columns(smallest="min(size)"))
    )
    can_match = (
        f"100 * (size - n_own) >= {settings.percent} * greatest(size, n_own + smallest)"
    )
    candidates = (
        skew_join(member_stats, min_sizes, "group")
        .filter(can_match)
        .select(members.columns)
    )
    return stage(
        skew_join(members, hot_buckets, "group", "left_anti").union(candidates)
    )


def _routing_masks(settings: Settings) -> dict[int, list[int]]:
    """Map the routing mask of each part of a chunk to the wildcard masks assigned to it.

    A wildcard mask goes to the first part it does not overlap. With ``chunk_errors + 1`` parts, one always exists.
    """
    symbol_masks = [0xFF << 8 * symbol for symbol in range(settings.chunk_symbols)]
    n_parts = settings.chunk_errors + 1
    routes: dict[int, list[int]] = {
        sum(symbol_masks[part::n_parts]): [] for part in range(n_parts)
    }
    for wildcard_mask in map(sum, combinations(symbol_masks, settings.chunk_errors)):
        routes[next(part for part in routes if not part & wildcard_mask)].append(
            wildcard_mask
        )
    return routes


def _compute_signature_batches(settings: Settings, batches: Batches) -> Batches:
    for batch in slice_by_text_size(batches):
        doc_shingles = shingle_sets(batch["text"], settings.shingle_words)
        chunks = _compute_signatures(doc_shingles, settings).view("<i8").ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "digest": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in doc_shingles
                ],
                "signature": pa.FixedSizeListArray.from_arrays(
                    chunks, settings.chunks
                ).cast(pa.list_(pa.int64())),
            }
        )


def _compute_signatures(
    doc_shingles: list[np.ndarray], settings: Settings
) -> np.ndarray:
    """Return one signature per shingle set, with eight bytes per chunk. Odd multipliers permute the 32-bit hashes."""
    n_symbols = settings.chunks * settings.chunk_symbols
    multipliers = np.random.default_rng(settings.seed).integers(
        1 << 32, size=n_symbols, dtype=np.uint32
    ) | np.uint32(1)
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    hashes = np.concatenate(doc_shingles).astype(np.uint32) | np.uint32(1)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.array(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    ).T
    symbols = (minhashes * _SYMBOL_MULTIPLIER) >> np.uint32(32 - settings.symbol_bits)
    signatures = np.zeros((len(doc_shingles), settings.chunks, 8), np.uint8)
    signatures[sizes > 0, :, : settings.chunk_symbols] = symbols.reshape(
        -1, settings.chunks, settings.chunk_symbols
    )
    return signatures.reshape(len(doc_shingles), -1)


def _within_radius(
    signatures: np.ndarray, radius: int, row: int, others: np.ndarray
) -> np.ndarray:
    mismatches = signatures[others] != signatures[row]
    return np.bitwise_count(mismatches.view(np.uint64)).sum(axis=1) <= radius


def _build_signature_matcher(
    settings: Settings, batch: pa.RecordBatch
) -> MatchFunction:
    signatures = (
        batch["signature"].flatten().to_numpy().view(np.uint8).reshape(len(batch), -1)
    )
    return partial(_within_radius, signatures, settings.radius)


def _build_text_matcher(settings: Settings, batch: pa.RecordBatch) -> MatchFunction:
    shingle_batches = [
        shingle_sets(part["text"], settings.shingle_words)
        for part in slice_by_text_size([batch])
    ]
    signatures = np.concatenate(
        [_compute_signatures(part, settings) for part in shingle_batches]
    )
    doc_shingles = [shingles for part in shingle_batches for shingles in part]
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    shared_counts = _count_shared_shingles(doc_shingles)

    def meets_threshold(
        overlap: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        return (
            100 * overlap >= settings.percent * (sizes[row] + sizes[others] - overlap)
        ) & (overlap > 0)

    def match_texts(row: int, others: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            np.minimum(shared_counts[row], shared_counts[others]), row, others
        )
        if is_match.any():
            is_match[is_match] = _within_radius(
                signatures, settings.radius, row, others[is_match]
            )
        if len(candidates := others[is_match]):
            row_shingles = doc_shingles[row]
            other_shingles = np.concatenate(
                [doc_shingles[i] for i in candidates.tolist()]
            )
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, other_shingles), mode="clip"
                )
                == other_shingles
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_match[is_match] = meets_threshold(overlap, row, candidates)
        return is_match

    return match_texts


def _count_shared_shingles(doc_shingles: list[np.ndarray]) -> np.ndarray:
    """Count each set's shingles that also occur in another set, an upper bound on any pairwise intersection."""
    all_shingles = np.concatenate(doc_shingles)
    order = np.argsort(all_shingles)
    duplicate_indices = np.flatnonzero(np.diff(all_shingles[order]) == 0)
    is_shared = np.zeros(len(all_shingles), bool)
    is_shared[order[duplicate_indices]] = is_shared[order[duplicate_indices + 1]] = True
    return np.diff(
        lengths_to_offsets(is_shared)[
            lengths_to_offsets([len(shingles) for shingles in doc_shingles])
        ]
    )
