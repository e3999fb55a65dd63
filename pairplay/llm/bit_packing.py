"""Token file format: fixed-width, bit-packed token ids in independently readable blocks.

All numbers are little-endian. The file layout is:

- data blocks, each with the same number of ids except the last, packed least significant bit first;
- a block index: each block's byte offset (8 bytes) and CRC-32 (4);
- a document index: each document's id (8), id validity flag (1), and first token offset (8);
- a trailer: token count (8), document count (8), ids per block (4), bits per id (4), and the magic bytes.
"""

import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from pairplay.llm.batches import lengths_to_offsets

_MAGIC = b"PPTOKEN1"
_TRAILER = "<QQII8s"
_TRAILER_SIZE = struct.calcsize(_TRAILER)
_BLOCK_DTYPE = np.dtype([("offset", "<u8"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("start", "<i8")])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids of up to 32 bits. Eight ids fill exactly ``bits`` bytes, so each lane is one vectorized step."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    words = np.zeros((len(groups), -(-bits // 8)), "<u8")
    for lane in range(8):
        (word, shift), values = divmod(lane * bits, 64), groups[:, lane].astype(
            np.uint64
        )
        words[:, word] |= values << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= values >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()[: _packed_size(len(ids), bits)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from ``data`` produced by ``pack``."""
    padded = data + bytes(bits + 8)
    groups = np.empty((-(-count // 8), 8), "<u4")
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, byte, (bits,))
        groups[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return groups.ravel()[:count]


def stored_bits(token_counts: np.ndarray, bits: int) -> np.ndarray:
    """Return each document's stored size in bits, including its index entry."""
    return token_counts * bits + 8 * _DOCUMENT_DTYPE.itemsize


def write_token_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bits: int,
    block_ids: int,
) -> tuple[int, int]:
    """Write batches of (document ids, token ids, tokens per document) and return the document and token counts."""
    block_index = []
    doc_index = bytearray()
    n_tokens = 0
    buffered = np.zeros(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), block_ids):
            packed = pack(ids[start : start + block_ids], bits)
            block_index.append((stream.tell(), zlib.crc32(packed)))
            stream.write(packed)

    for doc_ids, ids, token_counts in batches:
        entries = np.empty(len(token_counts), _DOCUMENT_DTYPE)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["start"] = n_tokens + lengths_to_offsets(token_counts)[:-1]
        doc_index += entries.tobytes()
        n_tokens += len(ids)
        buffered = np.concatenate([buffered, ids])
        full_blocks, buffered = np.split(
            buffered, [len(buffered) - len(buffered) % block_ids]
        )
        write_blocks(full_blocks)
    write_blocks(buffered)

    n_docs = len(doc_index) // _DOCUMENT_DTYPE.itemsize
    stream.write(np.array(block_index, _BLOCK_DTYPE).tobytes())
    stream.write(doc_index)
    stream.write(struct.pack(_TRAILER, n_tokens, n_docs, block_ids, bits, _MAGIC))
    return n_docs, n_tokens


class TokenFile:
    """Random-access reader for an open token file. Raises ``ValueError`` if the file is truncated or corrupt."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER_SIZE
        trailer = (
            file.read_at(_TRAILER_SIZE, trailer_offset) if trailer_offset >= 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.n_tokens, self.n_docs, self.block_ids, self.bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        self._file, self._documents_at = (
            file,
            trailer_offset - self.n_docs * _DOCUMENT_DTYPE.itemsize,
        )
        index_size = -(-self.n_tokens // self.block_ids) * _BLOCK_DTYPE.itemsize
        self._blocks = np.frombuffer(
            file.read_at(index_size, self._documents_at - index_size), _BLOCK_DTYPE
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token start offsets, followed by the last document's end offset."""
        entries = np.frombuffer(
            self._file.read_at(
                self.n_docs * _DOCUMENT_DTYPE.itemsize, self._documents_at
            ),
            _DOCUMENT_DTYPE,
        )
        return pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]), np.append(
            entries["start"], self.n_tokens
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {stop} are not among the file's {self.n_tokens}"
            )
        first_block, offset = divmod(start, self.block_ids)
        blocks = [
            self._block(block_number)
            for block_number in range(first_block, -(-stop // self.block_ids))
        ]
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, block_number: int) -> np.ndarray:
        count = min(self.block_ids, self.n_tokens - block_number * self.block_ids)
        offset, crc = self._blocks[block_number].tolist()
        packed = self._file.read_at(_packed_size(count, self.bits), offset)
        if zlib.crc32(packed) != crc:
            raise ValueError(f"block {block_number} of a token file is damaged")
        return unpack(packed, self.bits, count)


def _packed_size(count: int, bits: int) -> int:
    return -(-count * bits // 8)
