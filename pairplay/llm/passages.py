"""Split texts into overlapping passages and represent them as a sparse matrix of hashed term counts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pairplay.llm.batches import lengths_to_offsets, run_boundaries, concat_ranges
from pairplay.llm.words import WordHashes, hash_normalised_words

# Words are hashed to term ids in [1, N_TERM_BUCKETS). Term 0 pads short passages and has no weight.
N_TERM_BUCKETS = 1 << 19

_PASSAGES_PER_BATCH = 8192
_ENTRIES_PER_BATCH = 1024


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def row_norms(self) -> np.ndarray:
        return np.sqrt(
            np.bincount(self.rows, self.values * self.values, self.height)
        ).astype(np.float32)

    def transposed(self, n_columns: int) -> "Sparse":
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        return Sparse(
            self.columns[order], self.rows[order], self.values[order], n_columns
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        counts = np.bincount(self.rows, minlength=self.height)
        row_offsets = lengths_to_offsets(counts)
        row_order = np.argsort(counts)
        product = np.empty((self.height, dense.shape[1]), np.float32)
        for start, stop in run_boundaries(counts[row_order]):
            count = counts[row_order[start]]
            for rows in np.array_split(
                row_order[start:stop], 1 + (stop - start) * count // _ENTRIES_PER_BATCH
            ):
                entries = row_offsets[rows, None] + np.arange(count)
                product[rows] = (
                    self.values[entries][:, None]
                    @ dense.take(self.columns[entries], axis=0)
                )[:, 0]
        return product


class Passages(NamedTuple):
    """Spans of ``words``, each with the index of its source text."""

    words: WordHashes
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def words_of(self, index: int, margin: int = 0) -> np.ndarray:
        """Return a passage's word hashes, with up to ``margin`` words of context from its text on each side."""
        start = self.starts[index]
        text_index = self.texts[index]
        text_start, text_stop = self.words.offsets[text_index : text_index + 2]
        return self.words.hashes[
            max(start - margin, text_start) : min(
                start + self.lengths[index] + margin, text_stop
            )
        ]

    def stretches(
        self, selection: slice, margin: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Batched ``words_of``: return the hashes spanning consecutive passages, with relative starts and stops."""
        text_indices = self.texts[selection]
        offsets = self.words.offsets
        starts = np.maximum(self.starts[selection] - margin, offsets[text_indices])
        stops = np.minimum(
            self.starts[selection] + self.lengths[selection] + margin,
            offsets[text_indices + 1],
        )
        return (
            self.words.hashes[starts[0] : stops[-1]],
            starts - starts[0],
            stops - starts[0],
        )

    def term_counts(self) -> Sparse:
        """Return the term frequency matrix, with one row per passage."""
        width = int(self.lengths.max())
        start = self.starts[0]
        hashes = self.words.hashes[start : self.starts[-1] + width]
        terms = np.pad(
            np.maximum(hashes.astype(np.uint32) & np.uint32(N_TERM_BUCKETS - 1), 1),
            (0, width),
        )
        windows = sliding_window_view(terms, width)[self.starts - start]
        short_rows = np.flatnonzero(self.lengths < width)
        windows[short_rows] *= np.arange(width) < self.lengths[short_rows, None]
        windows.sort(axis=1)
        flat = windows.ravel()
        is_run_start = np.empty(len(flat), bool)
        np.not_equal(flat[1:], flat[:-1], out=is_run_start[1:])
        is_run_start[::width] = True
        run_starts = np.flatnonzero(is_run_start)
        return Sparse(
            run_starts // width,
            flat[run_starts].astype(np.intp),
            np.diff(run_starts, append=len(flat)),
            len(windows),
        )


def split_passages(texts: pa.Array, width: int) -> Iterator[Passages]:
    """Split texts into passages of ``width`` words with 50% overlap, and yield them in bounded batches.

    The last passage is aligned with the end of its text. A text shorter than ``width`` is a single passage.
    """
    words = hash_normalised_words(texts)
    stride = max(width // 2, 1)
    lengths = np.diff(words.offsets)
    max_starts = np.maximum(lengths - width, 0)
    counts = (lengths > 0) + -(-max_starts // stride)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = words.offsets[text_indices] + np.minimum(
        stride * concat_ranges(np.zeros_like(counts), counts), max_starts[text_indices]
    )
    for batch_start in range(0, len(text_indices), _PASSAGES_PER_BATCH):
        batch = slice(batch_start, batch_start + _PASSAGES_PER_BATCH)
        yield Passages(
            words,
            text_indices[batch],
            starts[batch],
            np.minimum(lengths[text_indices[batch]], width),
        )
