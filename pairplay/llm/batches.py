"""Helpers for processing Arrow batches in bounded chunks and aggregating per-partition results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

Batches = Iterator[pa.RecordBatch]

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 19
# Fixed per-row overhead, so that a slice of empty texts is also bounded.
_ROW_BYTES = 64

_CHUNK_SCHEMA = "piece INT, values BINARY"
_VALUES_PER_CHUNK = 4096
_CHUNKS_PER_BATCH = 32
_PARTITIONS_PER_REDUCER = 1024


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries into slices of about ``size`` bytes of ``text``. Null texts become empty."""
    for batch in batches:
        if batch["text"].null_count:
            batch = batch.set_column(
                batch.schema.get_field_index("text"),
                "text",
                batch["text"].fill_null(""),
            )
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        for start, stop in run_boundaries(end_offsets // size):
            yield batch.slice(start, stop - start)


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose values are in schema order."""
    return pa.record_batch(
        [[row[position] for row in rows] for position in range(len(schema))],
        schema=schema,
    )


def run_boundaries(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for each run of equal keys."""
    if len(keys):
        yield from pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def sum_over_partitions(
    df: DataFrame, partial_sum: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the arrays of the given ``shape`` that ``partial_sum`` returns for each partition.

    The arrays are split into chunks and summed on the executors in a two-level tree aggregation. Only the
    total is collected to the driver, regardless of the number of partitions.
    """

    def emit_partial_chunks(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is not None:
            values = (
                partial_sum(chain([first_batch], batches))
                .astype(np.float64, copy=False)
                .ravel()
            )
            splits = range(_VALUES_PER_CHUNK, len(values), _VALUES_PER_CHUNK)
            yield from _chunks_to_batches(dict(enumerate(np.split(values, splits))))

    reducer_id = floor(spark_partition_id() / _PARTITIONS_PER_REDUCER)
    chunks_df = df.mapInArrow(emit_partial_chunks, _CHUNK_SCHEMA).withColumn(
        "lane", reducer_id
    )
    for keys in (["piece", "lane"], ["piece"]):
        chunks_df = chunks_df.repartition(*keys).mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
    totals = [np.frombuffer(values) for _, values in sorted(chunks_df.collect())]
    return np.concatenate(totals).reshape(shape) if totals else np.zeros(shape)


def _sum_chunks(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk_id, values in zip(
            batch["piece"].to_pylist(), batch["values"], strict=True
        ):
            totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(values.as_py())
    yield from _chunks_to_batches(totals)


def _chunks_to_batches(chunks: dict[int, np.ndarray]) -> Batches:
    chunk_ids = list(chunks)
    for start in range(0, len(chunk_ids), _CHUNKS_PER_BATCH):
        batch_chunk_ids = chunk_ids[start : start + _CHUNKS_PER_BATCH]
        values = [chunks[chunk_id].tobytes() for chunk_id in batch_chunk_ids]
        yield pa.record_batch(
            {"piece": pa.array(batch_chunk_ids, pa.int32()), "values": values}
        )
