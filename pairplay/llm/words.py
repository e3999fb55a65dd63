"""Vectorised hashing of words and word shingles, without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairplay.llm.batches import lengths_to_offsets, concat_ranges

# Exclusive upper bound on shingle hashes, which keeps them non-negative as Spark BIGINTs.
HASH_RANGE = 1 << 63

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_folding_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_CASE_PRESERVING_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_WHITESPACE_FOLDING_TABLE = _build_folding_table(string.whitespace)
_PUNCTUATION_FOLDING_TABLE = _build_folding_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


class WordHashes(NamedTuple):
    """64-bit word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


class WordSpans(NamedTuple):
    """Word positions in the concatenated bytes of a batch of texts. See ``WordHashes`` for ``offsets``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a uint64."""
        return self._read(self.starts, self.lengths)

    def hashed(self) -> WordHashes:
        """Hash each word in eight-byte blocks. Most words fit in a single block."""
        hashes = _mix_bits(self.heads())
        hashes += self.lengths.view(np.uint64) * _GOLDEN
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            n_extra_blocks = (self.lengths[long_words] - 1) // 8
            word_indexes = np.repeat(long_words, n_extra_blocks)
            byte_offsets = 8 * concat_ranges(
                np.ones_like(n_extra_blocks), n_extra_blocks
            )
            blocks = self._read(
                self.starts[word_indexes] + byte_offsets,
                self.lengths[word_indexes] - byte_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                _mix_bits(blocks + byte_offsets.view(np.uint64) * _GOLDEN),
                lengths_to_offsets(n_extra_blocks)[:-1],
            )
        return WordHashes(hashes, self.offsets)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def locate_words(
    texts: pa.Array, translation_table: bytes = _CASE_PRESERVING_TABLE
) -> WordSpans:
    """Find word spans by splitting on bytes that ``translation_table`` maps to spaces (default: ASCII whitespace)."""
    data = b" ".join(
        [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
    ).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(starts, text_starts),
    )


def hash_whitespace_words(texts: pa.Array) -> WordHashes:
    """Split on ASCII whitespace, lowercase ASCII letters and hash each word."""
    return locate_words(texts, _WHITESPACE_FOLDING_TABLE).hashed()


def hash_normalised_words(texts: pa.Array) -> WordHashes:
    """Hash lowercased words, treating punctuation as a separator and each Chinese or Japanese character as a word."""
    texts = pc.utf8_lower(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    # Every character matched below has one of these UTF-8 lead bytes, so most Latin text skips both regex scans.
    if ((data == 0xC2) | (data >= 0xE2)).any():
        texts = pc.replace_substring_regex(
            texts, r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]", " "
        )
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    return locate_words(texts, _PUNCTUATION_FOLDING_TABLE).hashed()


def shingle_sets(
    texts: pa.Array, shingle_size: int, hash_limit: int = HASH_RANGE
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes that are below ``hash_limit``.

    A shingle is ``shingle_size`` consecutive whitespace-separated words. A shorter text forms a single
    shingle, and a text with no words has none.
    """
    words = hash_whitespace_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that short texts still form a full shingle.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    hashes = padded[: len(padded) - shingle_size + 1].copy()
    for offset in range(1, shingle_size):
        hashes *= _GOLDEN
        hashes += padded[offset : offset + len(hashes)]
    hashes = (_mix_bits(hashes) >> np.uint64(1)).view(np.int64)

    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    stops = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    if hash_limit < HASH_RANGE:
        sampled_indexes = np.flatnonzero(hashes < hash_limit)
        hashes, starts, stops = (
            hashes[sampled_indexes],
            np.searchsorted(sampled_indexes, starts),
            np.searchsorted(sampled_indexes, stops),
        )
    return [
        _distinct(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first_occurrence = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first_occurrence[1:])
    return values[is_first_occurrence]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= _FIRST_MIXER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIXER
    values ^= values >> np.uint64(31)
    return values
