"""Vectorized upper bounds on the overlap between every text span and every query passage.

Hash collisions can only raise a bound, so filtering on these bounds produces no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from pairplay.llm.batches import run_boundaries, concat_ranges

_BUCKETS = 1 << 12
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Longer phrases are indexed by a prefix of this many words.
_KEY_WORDS = 8


class WordIndex:
    """Index of the word hashes in each query passage."""

    def __init__(self, queries: Sequence[np.ndarray]):
        self.sizes = np.array([len(words) for words in queries])
        # Pad short passages with a sentinel bucket that no word hashes to.
        self._buckets = np.full((self.sizes.max(), len(queries)), _BUCKETS)
        for query_id, words in enumerate(queries):
            self._buckets[: len(words), query_id] = words % _BUCKETS

    def most_shared(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """For each query and span of ``words``, return an upper bound on the number of query words in the span."""
        present = np.zeros((_BUCKETS + 1, len(starts)), np.uint8)
        buckets = (words % _BUCKETS).astype(np.intp)
        present[
            buckets[concat_ranges(starts, stops - starts)],
            np.repeat(np.arange(len(starts)), stops - starts),
        ] = 1
        counts = np.zeros(
            (len(self.sizes), len(starts)), np.min_scalar_type(len(self._buckets))
        )
        for position_buckets in self._buckets:
            counts += present.take(position_buckets, axis=0)
        return counts


class PhraseIndex:
    """Index of any number of phrases per query passage, each given as an array of word hashes."""

    def __init__(self, phrases: Sequence[Iterable[np.ndarray]]):
        by_length = defaultdict(list)
        for query_id, query_phrases in enumerate(phrases):
            for phrase in query_phrases:
                by_length[min(len(phrase), _KEY_WORDS)].append(
                    (phrase[:_KEY_WORDS], query_id)
                )
        self._n_sought, self._tables = len(phrases), {}
        for length, entries in by_length.items():
            prefixes, query_ids = zip(*entries, strict=True)
            keys = _ngram_hashes(np.concatenate(prefixes), length)[::length]
            order = np.argsort(keys)
            self._tables[length] = keys[order], np.array(query_ids)[order]

    def may_occur(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """For each query and span of ``words``, return whether any of the query's phrases may start in the span."""
        found = np.zeros((self._n_sought, len(starts)), bool)
        for length, (keys, query_ids) in self._tables.items():
            hashes = _ngram_hashes(words, length)
            positions = np.flatnonzero(
                keys.take(keys.searchsorted(hashes), mode="clip") == hashes
            )
            positions = positions[np.argsort(hashes[positions], kind="stable")]
            for run_start, run_stop in run_boundaries(hashes[positions]):
                key = hashes[positions[run_start]]
                key_positions = positions[run_start:run_stop]
                matched_query_ids = query_ids[
                    keys.searchsorted(key) : keys.searchsorted(key, "right")
                ]
                found[matched_query_ids] |= key_positions.searchsorted(
                    starts
                ) < key_positions.searchsorted(stops)
        return found


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    hashes = words[: max(len(words) - length + 1, 0)].copy()
    for offset in range(1, length):
        hashes *= _MULTIPLIER
        hashes += words[offset : offset + len(hashes)]
    return hashes
