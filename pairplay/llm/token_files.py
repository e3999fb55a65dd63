"""Store a corpus as one stream of bit-packed token ids, in files that tasks write and read in parallel.

A folder holds the files, in the ``bit_packing`` format, and a ``manifest`` table with each one's
``file`` name, ``n_docs``, ``n_tokens`` and ``start``, the offset of its first token in the stream.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from pairplay.llm.batches import (
    Batches,
    lengths_to_offsets,
    run_boundaries,
    slice_by_text_size,
)
from pairplay.llm.bit_packing import TokenFile, stored_bits, write_token_file
from pairplay.llm.encoding import TextEncoder, WordEncoder
from pairplay.session import get_shuffle_partitions
from pairplay.sources import task_files
from pairplay.sources.location import Location

_FILE_STATS_SCHEMA = "file STRING, n_docs BIGINT, n_tokens BIGINT"
_MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, start BIGINT"
_TOKENS_PER_BATCH = 1 << 20

# A batch of consecutive documents: (document ids, flattened token ids, token count per document).
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    target: Location,
    tokenizer_json: str,
    *,
    end_id: int,
    by_word: bool = False,
    n_ranges: int | None = None,
    file_bytes: int = 256 << 20,
    block_ids: int = 1 << 16,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, write the ids in ``doc_id`` order, and return the manifest.

    The largest token id determines the bit width. ``by_word`` is much faster but requires a tokenizer that
    drops whitespace; others are rejected. Rows are shuffled once, into at most ``n_ranges`` range
    partitions (default: the session's shuffle partitions). Each partition rolls over to a new file at a
    document boundary about every ``file_bytes``, which bounds the index that writers and readers hold.

    Null text is treated as empty and produces only the end id. Every row is written: null ids sort first,
    and ties on ``doc_id`` are broken by text hash. An empty table produces an empty manifest. The folder
    is published atomically and must not already exist.
    """
    spark = docs.sparkSession
    encoder_type = WordEncoder if by_word else TextEncoder
    if not 0 <= end_id < 1 << 32:
        raise ValueError("the end id must be an unsigned 32-bit integer")
    if file_bytes < 1:
        raise ValueError("a file must be allowed at least one byte")
    bit_width = max(encoder_type(tokenizer_json).greatest_id(), end_id, 1).bit_length()
    tokenizer_bc = spark.sparkContext.broadcast({"definition": tokenizer_json})

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    texts = texts.repartitionByRange(
        n_ranges or get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with target.publishing() as staging_folder:
        staging_folder.make_folder()
        folder_uri = staging_folder.uri()

        def write_partition(batches: Batches) -> Batches:
            indexed_batches = _split_by_file(
                _encode(batches, tokenizer_bc, encoder_type, end_id),
                bit_width,
                file_bytes,
            )
            for file_index, file_batches in groupby(indexed_batches, itemgetter(0)):
                name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:012d}.bin"
                with task_files.creating(folder_uri, name) as stream:
                    n_docs, n_tokens = write_token_file(
                        stream, map(itemgetter(1), file_batches), bit_width, block_ids
                    )
                yield pa.record_batch(
                    {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
                )

        # The unpartitioned window only processes one row per file.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        file_stats = texts.mapInArrow(write_partition, _FILE_STATS_SCHEMA)
        file_stats.withColumn("start", start).write.parquet(
            (staging_folder / "manifest").path
        )
    tokenizer_bc.unpersist()
    return read_manifest(target)


def read_manifest(folder: Location) -> DataFrame:
    """Read the manifest that lists a folder's token files."""
    return (folder / "manifest").read_parquet(_MANIFEST_SCHEMA)


def read_documents(folder: Location) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every document; ``ids`` holds little-endian 32-bit integers."""
    manifest = read_manifest(folder).repartitionByRange(
        get_shuffle_partitions(folder.spark), "file"
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return manifest.mapInArrow(partial(_read_files, folder.uri()), schema)


def read_range(folder: Location, start: int, stop: int) -> np.ndarray:
    """Read only the token ids at stream offsets ``[start, stop)``, clipped to the bounds of the stream."""
    overlapping_files = read_manifest(folder).filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    chunks = [np.zeros(0, "<u4")]
    for entry in overlapping_files.orderBy("start").collect():
        with task_files.open_input_file(f"{folder.uri()}/{entry.file}") as file:
            chunks.append(
                TokenFile(file).read(
                    max(start - entry.start, 0), min(stop - entry.start, entry.n_tokens)
                )
            )
    return np.concatenate(chunks)


def _encode(
    batches: Batches,
    tokenizer_bc: Broadcast,
    encoder_type: type[TextEncoder],
    end_id: int,
) -> Iterator[_EncodedBatch]:
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves its word cache.
    worker_cache = tokenizer_bc.value
    for batch in slice_by_text_size(batches):
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = encoder_type(worker_cache["definition"])
        ids, counts = worker_cache["encoder"].encode(batch["text"])
        yield batch["doc_id"], np.insert(ids, np.cumsum(counts), end_id), counts + 1


def _split_by_file(
    batches: Iterator[_EncodedBatch], bit_width: int, file_bytes: int
) -> Iterator[tuple[int, _EncodedBatch]]:
    """Split batches at file boundaries, yielding ``(file index, batch)`` pairs.

    Boundaries depend only on the documents, so a retried task writes the same files.
    """
    total_bits = 0
    for doc_ids, ids, counts in batches:
        offsets = lengths_to_offsets(counts)
        bit_offsets = total_bits + lengths_to_offsets(stored_bits(counts, bit_width))
        file_indices = bit_offsets[:-1] // (8 * file_bytes)
        total_bits = bit_offsets[-1]
        for start, stop in run_boundaries(file_indices):
            yield int(file_indices[start]), (
                doc_ids[start:stop],
                ids[offsets[start] : offsets[stop]],
                counts[start:stop],
            )


def _read_files(folder_uri: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_input_file(f"{folder_uri}/{entry['file']}") as file:
            tokens = TokenFile(file)
            doc_ids, all_offsets = tokens.documents()
            for start, stop in run_boundaries(all_offsets[:-1] // _TOKENS_PER_BATCH):
                offsets = all_offsets[start : stop + 1]
                buffers = [
                    None,
                    pa.py_buffer(4 * (offsets - offsets[0])),
                    pa.py_buffer(tokens.read(offsets[0], offsets[-1])),
                ]
                ids = pa.Array.from_buffers(
                    pa.large_binary(), stop - start, buffers
                ).cast(pa.binary())
                spans = {
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {"doc_id": doc_ids[start:stop], **spans, "ids": ids}
                )
