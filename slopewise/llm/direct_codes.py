"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each id is replaced by its frequency rank, so common ids map to small values. Each value is split into chunks, least
significant bits first. Level 0 holds the first chunk of every value, level 1 the second chunk of those that need one,
and so on. A level's continuation bitmap flags the values that have more chunks, and the number of set bits before a
value is its index in the next level. A rank directory gives that count from one entry and at most 64 bitmap bytes.

Binary layout (integers are little-endian, bits are packed least significant first):

    header     "DAC1", the number of levels and the number of distinct ids (32 bits each)
    levels     for each: its chunk width in bits and its number of chunks (64 bits each)
    ids        the distinct ids, most frequent first (32 bits each)
    for each level: the chunks; then, except for the last level, the bitmap and the rank directory (64 bits per entry)
"""

import struct
from collections.abc import Callable, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from slopewise.llm.batches import lengths_to_offsets

CHUNK_BITS = (8, 4)
_MAGIC = b"DAC1"
_HEADER, _HEADER_BYTES = "<4sII", 12
_LEVEL, _LEVEL_BYTES = "<QQ", 16
_RANK_BITS = 512


def encode(ids: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS) -> bytes:
    """Encode a sequence of ids. `chunk_bits` sets the chunk width per level; the last width repeats as needed."""
    if not chunk_bits or not set(chunk_bits) <= {1, 2, 4, 8}:
        raise ValueError(f"chunks must be 1, 2, 4 or 8 bits wide, not {chunk_bits}")
    counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    np.add.at(counts, ids, 1)
    ids_by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.min_scalar_type(len(ids_by_frequency)))
    ranks[ids_by_frequency] = np.arange(len(ids_by_frequency))

    values = ranks[ids]
    level_headers = []
    sections = []
    for width in chain(chunk_bits, repeat(chunk_bits[-1])):
        level_headers.append(struct.pack(_LEVEL, width, len(values)))
        sections.append(
            _pack_chunks((values & ((1 << width) - 1)).astype(np.uint8), width)
        )
        has_more = values >= 1 << width
        if not has_more.any():
            break
        bitmap = np.packbits(has_more, bitorder="little")
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), _RANK_BITS // 8),
            dtype=np.int64,
        )
        sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u8")]
        values = values[has_more] >> width
    header = struct.pack(_HEADER, _MAGIC, len(level_headers), len(ids_by_frequency))
    return b"".join([header, *level_headers, ids_by_frequency.astype("<u4"), *sections])


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class DirectCodes:
    """Random-access decoder backed by ``read(offset, length)``. ``codes[i]`` reads only a few bytes per level."""

    def __init__(self, read: Callable[[int, int], bytes]):
        magic, n_levels, self._distinct_ids = struct.unpack(
            _HEADER, read(0, _HEADER_BYTES)
        )
        if magic != _MAGIC:
            raise ValueError("these bytes are not a directly addressable code")
        self._read = read
        self._ids_at = _HEADER_BYTES + n_levels * _LEVEL_BYTES
        self._levels: list[_Level] = []
        chunks_offset = self._ids_at + 4 * self._distinct_ids
        for width, count in struct.iter_unpack(
            _LEVEL, read(_HEADER_BYTES, n_levels * _LEVEL_BYTES)
        ):
            bitmap_offset = chunks_offset + _ceil_div(count * width, 8)
            ranks_offset = bitmap_offset + _ceil_div(count, 8)
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + 8 * _ceil_div(count, _RANK_BITS)

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < len(self):
            raise IndexError(f"there is no id at {index} of {len(self)}")
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            value |= (
                self._number(level.chunks_at + byte, 1) >> bit & (1 << level.width) - 1
            ) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, _RANK_BITS)
            flags = self._number(
                level.bitmap_at + block * _RANK_BITS // 8, bit // 8 + 1
            )
            if not flags >> bit & 1:
                break
            index = (
                self._number(level.ranks_at + 8 * block, 8)
                + (flags & (1 << bit) - 1).bit_count()
            )
            shift += level.width
        return self._number(self._ids_at + 4 * value, 4)

    def decode(self) -> np.ndarray:
        """Decode all ids as unsigned 32-bit integers."""
        values = None
        for level in reversed(self._levels):
            packed = np.frombuffer(
                self._read(level.chunks_at, level.bitmap_at - level.chunks_at), np.uint8
            )
            chunks = _unpack_chunks(packed, level.width)[: level.count].astype(
                np.min_scalar_type(self._distinct_ids)
            )
            if values is not None:
                bitmap = np.frombuffer(
                    self._read(level.bitmap_at, level.ranks_at - level.bitmap_at),
                    np.uint8,
                )
                continued_idx = np.flatnonzero(
                    np.unpackbits(bitmap, count=level.count, bitorder="little").view(
                        bool
                    )
                )
                chunks[continued_idx] |= values << level.width
            values = chunks
        return np.frombuffer(self._read(self._ids_at, 4 * self._distinct_ids), "<u4")[
            values
        ]

    def _number(self, offset: int, length: int) -> int:
        return int.from_bytes(self._read(offset, length), "little")


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed = np.zeros(_ceil_div(len(chunks), chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << (slot * width)
    return packed


def _unpack_chunks(packed: np.ndarray, width: int) -> np.ndarray:
    return np.column_stack(
        [packed >> shift & (1 << width) - 1 for shift in range(0, 8, width)]
    ).ravel()


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
