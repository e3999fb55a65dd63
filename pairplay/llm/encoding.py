"""Encode text as token ids using a tokenizer from the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pairplay.llm.batches import lengths_to_offsets, concat_ranges
from pairplay.llm.words import locate_words

# Per-worker cache limits (about 100 MB). The cache is reset when either limit is reached.
MEMORY_WORDS = 1 << 21
MAX_CACHED_IDS = 1 << 23

_WORDS_PER_LOOKUP = 1 << 17
_WORDS_PER_CALL = 256

# Separates words batched into one tokenizer call. It is rare in input text, but can occur.
_SEPARATOR = "^"

# Used to detect whether whitespace or neighbouring words affect the token ids.
_PROBE_TEXT = " It's 12 o'clock ,\tsaid  Zoë:\r\n\n'new york' \x0b\x0c e ́ ΟΔΟΣ . . "

Encoded = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids and the token count of each text."""
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> Encoded:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )


class WordEncoder(TextEncoder):
    """A much faster equivalent of ``TextEncoder`` for tokenizers that split on whitespace and discard it.

    These tokenizers encode words independently, so each distinct word is encoded once and cached.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._divider_ids, _ = self._encode_each([_SEPARATOR])
        self._forget()
        if not np.array_equal(
            self.encode(pa.array([_PROBE_TEXT]))[0], self._encode_each([_PROBE_TEXT])[0]
        ):
            raise ValueError(
                "this tokenizer keeps white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> Encoded:
        words = locate_words(texts)
        prefixes = words.heads()
        hashes = words.hashed().hashes
        ids = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, np.int64)]
        step = min(_WORDS_PER_LOOKUP, MEMORY_WORDS)
        for offset in range(0, len(hashes), step):
            if (
                self._known.count + step > MEMORY_WORDS
                or self._ends[self._known.count] > MAX_CACHED_IDS
            ):
                self._forget()
            word_indices, misses = self._known.number(
                prefixes[offset : offset + step], hashes[offset : offset + step]
            )
            spans = zip(
                words.starts[offset + misses].tolist(),
                words.lengths[offset + misses].tolist(),
                strict=True,
            )
            self._learn([words.data[start : start + length] for start, length in spans])
            starts = self._ends.take(word_indices - 1)
            counts.append(self._ends.take(word_indices) - starts)
            ids.append(
                np.frombuffer(self._ids, np.uint32).take(
                    concat_ranges(starts, counts[-1])
                )
            )
        return np.concatenate(ids), np.diff(
            lengths_to_offsets(np.concatenate(counts))[words.offsets]
        )

    def _forget(self) -> None:
        self._known = _WordIndexer(MEMORY_WORDS)
        self._ids, self._ends = bytearray(), np.zeros(MEMORY_WORDS + 1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Encode the most recently indexed words and cache their token ids."""
        for offset in range(0, len(words), _WORDS_PER_CALL):
            ids, counts = self._encode_words(words[offset : offset + _WORDS_PER_CALL])
            n_cached = self._known.count - len(words) + offset
            self._ends[n_cached + 1 : n_cached + 1 + len(counts)] = self._ends[
                n_cached
            ] + np.cumsum(counts)
            self._ids += ids.tobytes()

    def _encode_words(self, words: list[bytes]) -> Encoded:
        """Encode words in one call to halve the cost, or individually if the separator is ambiguous."""
        separator = f" {_SEPARATOR} ".encode()
        ids, _ = self._encode_each([(separator.join(words) + separator).decode()])
        if len(self._divider_ids) == 1:
            separator_positions = np.flatnonzero(ids == self._divider_ids[0])
            if len(separator_positions) == len(words):
                return (
                    np.delete(ids, separator_positions),
                    np.diff(separator_positions, prepend=-1) - 1,
                )
        return self._encode_each([word.decode() for word in words])


class _WordIndexer:
    """A vectorised hash table that assigns 1-based indices to distinct words, keyed by byte prefix and hash."""

    def __init__(self, capacity: int):
        self.count = 0
        self._slots = np.zeros(2 << (capacity - 1).bit_length(), np.int32)
        self._heads, self._hashes = np.zeros((2, capacity + 1), np.uint64)

    def number(
        self, prefixes: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of every word and one input position for each newly inserted word."""
        word_indices = np.empty(len(hashes), np.int64)
        new_positions = [np.zeros(0, np.int64)]
        pending = np.arange(len(hashes))
        slots = hashes.view(np.int64) & (len(self._slots) - 1)
        while len(pending):
            entries = self._slots.take(slots)
            misses = np.flatnonzero(entries == 0)
            free_slots, to_insert = np.unique(slots[misses], return_index=True)
            to_insert = misses[to_insert]
            new_indices = self.count + 1 + np.arange(len(free_slots))
            self._slots[free_slots] = new_indices
            self._heads[new_indices], self._hashes[new_indices] = (
                prefixes[to_insert],
                hashes[to_insert],
            )
            self.count += len(new_indices)
            new_positions.append(pending[to_insert])

            entries[misses] = self._slots[slots[misses]]
            word_indices[pending] = entries
            collided = np.flatnonzero(
                (self._hashes.take(entries) != hashes)
                | (self._heads.take(entries) != prefixes)
            )
            pending = pending[collided]
            prefixes = prefixes[collided]
            hashes = hashes[collided]
            slots = (slots[collided] + 1) & (len(self._slots) - 1)
        return word_indices, np.concatenate(new_positions)
