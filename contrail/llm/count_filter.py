"""A Bloom filter that holds quantised counts: the log-frequency Bloom filter.

A count is kept as its number of binary digits, its level.  An item of level 3 is
entered at levels 1, 2 and 3, each with positions of its own.  Reading asks for
level 1, 2 and so on until one is missing, so an answer can be too high (rarely, and
each further level is rarer still) but never too low.

The items are dealt out to segments by number.  Segments are built on their own, by
separate tasks, and sized for their own items.  The driver broadcasts them in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.word_ids import mixed

# Positions per item and level: a missing item passes a level once in 2 ** POSITIONS.
POSITIONS = 4
_BITS_PER_ENTRY = POSITIONS / np.log(2)
# Size of a piece, roughly; the driver and each worker hold one at a time.
PIECE_BYTES = 32 << 20
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def level_of(counts: np.ndarray) -> np.ndarray:
    """The number of binary digits of each count (0 for 0)."""
    return np.frexp(counts.astype(np.float64))[1]


def typical_count(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level (0 for level 0)."""
    return np.where(levels > 0, (np.exp2(levels - 1) + np.exp2(levels) - 1) / 2, 0.0)


def _positions(ids: np.ndarray, level: int, sizes: np.ndarray | np.uint64) -> list[np.ndarray]:
    """Where items of a level are entered in segments of ``sizes`` bits (under 2 ** 32)."""
    bits = mixed(ids + np.uint64(level * 0xD1B54A32D192ED03 % 2**64))
    low, high = bits & _LOW, bits >> _HALF
    return [(low + np.uint64(i) * high & _LOW) * sizes >> _HALF for i in range(POSITIONS)]


def build_segment(ids: np.ndarray, counts: np.ndarray) -> tuple[int, bytes]:
    """The size in bits and the bits of a segment that holds distinct ``ids`` with their counts."""
    levels = level_of(counts)
    size = 8 * max(1, int(np.ceil(levels.sum() * _BITS_PER_ENTRY / 8)))
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for where in _positions(ids[levels >= level], level, np.uint64(size)):
            bits[where] = True
    return size, np.packbits(bits, bitorder="little").tobytes()


class FilterPiece:
    """Some of a filter's segments, side by side."""

    def __init__(self, n_segments: int, segments: Sequence[tuple[int, int, bytes]]):
        """``segments`` are (number, size, bits) of the ``n_segments`` that the filter has."""
        self.sizes = np.zeros(n_segments, np.uint64)
        self.starts = np.zeros(n_segments, np.uint64)
        place = 0
        for number, size, _ in segments:
            self.sizes[number], self.starts[number] = size, place
            place += size
        self.bits = np.frombuffer(b"".join(bits for *_, bits in segments), np.uint8)

    def read_levels(self, ids: np.ndarray, levels: np.ndarray) -> None:
        """Sets ``levels`` for those of ``ids`` whose segment is here."""
        segment = ids % np.uint64(len(self.sizes))
        left = np.flatnonzero(self.sizes[segment])
        ids, sizes, starts = ids[left], self.sizes[segment[left]], self.starts[segment[left]]
        level = 0
        while len(left):
            level += 1
            held = np.ones(len(left), bool)
            for where in _positions(ids, level, sizes):
                where += starts
                held &= (self.bits[where >> np.uint64(3)] >> (where & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left, ids, sizes, starts = left[held], ids[held], sizes[held], starts[held]
            levels[left] = level


def broadcast_pieces(segments: DataFrame, n_segments: int) -> tuple[Broadcast, ...]:
    """``segments(segment, size, bits)`` as pieces for the workers."""
    context = segments.sparkSession.sparkContext
    pieces, numbers, size = [], [], 0
    sizes = segments.select("segment", "size").orderBy("segment").collect()
    for i, row in enumerate(sizes, 1):
        numbers.append(row.segment)
        size += row.size // 8
        if size >= PIECE_BYTES or i == len(sizes):
            held = segments.where(F.col("segment").isin(numbers)).select("segment", "size", "bits").collect()
            pieces.append(context.broadcast(FilterPiece(n_segments, held)))
            numbers, size = [], 0
    return tuple(pieces)


def read_pieces(pieces: Sequence[Broadcast]) -> Iterator[FilterPiece]:
    """The pieces one by one; each leaves the worker's memory after use and stays in its file."""
    for piece in pieces:
        yield piece.value
        if getattr(piece, "_path", None):
            vars(piece).pop("_value", None)
