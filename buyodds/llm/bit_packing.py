"""Bit-packed file format for token ids, with a fixed bit width and independently readable blocks.

All numbers are little-endian, and ids are packed least significant bit first::

    blocks           ``block_tokens`` ids each (the last may hold fewer), padded to a byte boundary
    block offsets    int64 per block, plus an end offset: the block's byte offset in the file
    block checksums  int64 per block: the CRC-32 of its bytes
    document ids     int64 per document; the first ``null_ids`` documents have a null id
    document bounds  int64 per document, plus an end offset: the index of the document's first token
    trailer          magic, bits per id, ``block_tokens``, block count, document count, ``null_ids``
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from buyodds.llm.ragged import lengths_to_offsets

_MAGIC = b"TOKBITS1"
_TRAILER = "<8s5q"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in a vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids of up to 32 bits. Every 64 ids fill ``bits`` 64-bit words, so packing is vectorised per lane."""
    if len(ids) and not (ids.min() >= 0 and int(ids.max()) < 1 << bits):
        raise ValueError(f"An id does not fit into {bits} bits")
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.ravel()[: len(ids)] = ids
    words = np.zeros((len(lanes), bits), "<u8")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids in the range ``[start, stop)``, using one unaligned 64-bit load, shift and mask per id."""
    windows = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=1)
    bit_offsets = np.arange(start, stop) * bits
    shifted = windows[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint64)
    return (shifted & np.uint64((1 << bits) - 1)).astype(np.uint32)


class TokenWriter:
    """Writes tokenized documents to a stream, buffering less than one block of ids between calls."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_tokens: int):
        self._stream = stream
        self._bits = bits
        self._block_tokens = block_tokens
        self._waiting = np.empty(0, np.int32)
        self._block_sizes = []
        self._checksums = []
        self._doc_ids = []
        self._lengths = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents from their concatenated token ids. Documents with a null ``doc_id`` must come first."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_tokens:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the index and trailer, and return the document and token counts."""
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        bounds = lengths_to_offsets(np.concatenate(self._lengths))
        for section in (
            lengths_to_offsets(self._block_sizes),
            self._checksums,
            doc_ids.fill_null(0),
            bounds,
        ):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        counts = len(self._checksums), len(doc_ids), doc_ids.null_count
        self._stream.write(
            struct.pack(_TRAILER, _MAGIC, self._bits, self._block_tokens, *counts)
        )
        return len(doc_ids), int(bounds[-1])

    def _write_block(self) -> None:
        block = pack_ids(self._waiting[: self._block_tokens], self._bits)
        self._waiting = self._waiting[self._block_tokens :]
        self._stream.write(block)
        self._block_sizes.append(len(block))
        self._checksums.append(zlib.crc32(block))


class TokenReader:
    """Random-access reader for a token file. Document ``i`` has id ``doc_ids[i]`` and starts at ``doc_bounds[i]``."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, index_end) if index_end >= 0 else b""
        if not trailer.startswith(_MAGIC):
            raise ValueError("Not a whole token file")
        _, self.bits, self._block_tokens, n_blocks, n_docs, n_null_ids = struct.unpack(
            _TRAILER, trailer
        )
        section_ends = np.cumsum([n_blocks + 1, n_blocks, n_docs, n_docs + 1])
        index = np.frombuffer(
            file.read_at(8 * section_ends[-1], index_end - 8 * section_ends[-1]), "<i8"
        )
        self._offsets, self._checksums, doc_ids, self.doc_bounds = np.split(
            index, section_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
        self._file = file

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.doc_bounds[-1]:
            raise IndexError(
                f"{start}:{stop} is not within the file's {self.doc_bounds[-1]} ids"
            )
        block_size = self._block_tokens
        chunks = [np.empty(0, np.uint32)]
        for block in range(start // block_size, -(-stop // block_size)):
            packed = self._file.read_at(
                self._offsets[block + 1] - self._offsets[block], self._offsets[block]
            )
            if zlib.crc32(packed) != self._checksums[block]:
                raise ValueError(f"Block {block} of the token file is damaged")
            chunks.append(
                unpack_ids(
                    packed,
                    self.bits,
                    max(start - block * block_size, 0),
                    min(stop - block * block_size, block_size),
                )
            )
        return np.concatenate(chunks)
