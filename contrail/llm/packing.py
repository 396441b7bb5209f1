"""Packing tokenised documents into training sequences with almost no padding.

Whole windows are cut off a long document first.  What remains of each document
is combined by minimum bin slack: a bitset subset-sum program over the lengths at
hand finds the multiset that fills a window closest to its capacity.
"""

from __future__ import annotations

import functools
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.bytepair import CACHED_PIECES, Pieces, _byte_letters, pieces

WINDOW = 1024
END_ID = 0
# Remainders packed together; bounds a task's memory at any partition size.
POOL = 8192
ID_BYTES = 4
# Rows handed back to Spark at a time; a full window's ids take 4 kB, and a batch is held three times over.
ROWS_PER_BATCH = 512


class PieceIds(dict):
    """Token ids of each piece seen, as little-endian unsigned 32-bit integers."""

    def __init__(self, cut: Pieces):
        super().__init__()
        byte = _byte_letters()
        special = set(cut.special)
        ranks = {bytes(map(byte.__getitem__, token)): i
                 for token, i in cut.read_spec()["model"]["vocab"].items() if token not in special}
        # The splitting is done before, so the encoder takes each piece whole.
        self._encode = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._encode(piece), "<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


@functools.lru_cache(4)
def piece_ids(vocabulary: str) -> PieceIds:
    """The encoder of a vocabulary file, shared by all tasks of a process."""
    return PieceIds(pieces(vocabulary))


def encode(text: str, cut: Pieces, ids: PieceIds) -> bytes:
    """A text's token ids, special tokens' strings included, as 32-bit integers."""
    parts, special = cut.sections(text)
    out = [b"".join(map(ids.__getitem__, cut.split(parts[0])))]
    for name, part in zip(special, parts[1:], strict=True):
        out.append(cut.special[name].to_bytes(ID_BYTES, "little"))
        out.append(b"".join(map(ids.__getitem__, cut.split(part))))
    return b"".join(out)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths (length -> how many) whose sum is closest below capacity.

    Bit s of a reachable set says that some multiset sums to s.  Each length is
    added in lots of 1, 2, 4, ... copies, so any count up to the one at hand can
    be made; walking the sets backwards gives the counts of one best multiset.
    """
    mask, reach, steps = (1 << capacity + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, lot = min(counts[length], capacity // length), 1
        while left > 0 and not reach >> capacity & 1:
            lot = min(lot, left)
            steps.append((reach, length, lot))
            reach |= reach << length * lot & mask
            left -= lot
            lot *= 2
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for before, length, lot in reversed(steps):
        if not before >> total & 1:
            chosen[length] += lot
            total -= length * lot
    return dict(chosen)


def _pop(pool: dict[int, deque], length: int) -> tuple:
    """Removes one piece of a length from the pool."""
    piece = pool[length].popleft()
    if not pool[length]:
        del pool[length]
    return piece


def _take(pool: dict[int, deque], window: int) -> list[tuple]:
    """Removes from the pool the pieces of one window and returns them.

    The longest piece opens the window and the best multiset fills the space it
    leaves.  When none fills it whole, one more piece is cut to close the gap; its
    rest goes back to the pool.
    """
    taken, gap = [], window
    if (longest := max(pool)) <= window:
        taken, gap = [_pop(pool, longest)], window - longest
    for length, times in fill_window({n: len(q) for n, q in pool.items() if n <= gap}, gap).items():
        taken += [_pop(pool, length) for _ in range(times)]
        gap -= length * times
    if gap:
        length = min(n for n in pool if n > gap)
        doc, start, ids, total = _pop(pool, length)
        taken.append((doc, start, ids[:gap * ID_BYTES], total))
        pool[length - gap].append((doc, start + gap, ids[gap * ID_BYTES:], total))
    return taken


def _windows(documents: Iterable[tuple[int, bytes]], window: int, pool_size: int) -> Iterator[list[tuple]]:
    """Sequences of pieces (doc_id, start, ids, document tokens), each filled to the window.

    Only the last tokens of the iterator fall short of a window; they are cut
    into sequences whose lengths are powers of two, which need no padding.
    """
    pool: dict[int, deque] = defaultdict(deque)
    held = tokens = 0
    for doc, ids in documents:
        total = len(ids) // ID_BYTES
        whole = total - total % window
        for start in range(0, whole, window):
            yield [(doc, start, ids[start * ID_BYTES:(start + window) * ID_BYTES], total)]
        if whole < total:
            pool[total - whole].append((doc, whole, ids[whole * ID_BYTES:], total))
            held, tokens = held + 1, tokens + total - whole
        if held >= pool_size:
            while tokens >= window and sum(map(len, pool.values())) > pool_size // 2:
                yield _take(pool, window)
                tokens -= window
            held = sum(map(len, pool.values()))
    while tokens:
        size = min(window, 1 << tokens.bit_length() - 1)
        yield _take(pool, size)
        tokens -= size


def pack_documents(docs: DataFrame, vocabulary: str, *, window: int = WINDOW,
                   pool_size: int = POOL) -> DataFrame:
    """Packs every document of ``docs(doc_id, text)`` into sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before it),
    length, ids (binary: little-endian unsigned 32-bit token ids), doc_tokens,
    sequence_id and offset (the piece's place in its sequence).  A document is its
    token ids by the ``tokenizers`` JSON file ``vocabulary``, then id 0.

    Every input partition is packed on its own, in one pass and without a
    shuffle, holding at most ``pool_size`` remainders; a lost task yields the same
    rows again.  All sequences are full but the last few of a partition, whose
    lengths are powers of two (``window`` must be one as well).  A NULL or empty
    text is packed as the end id alone.  Repeated rows are packed as often as they
    occur; an empty table gives no rows; other columns are ignored.
    """
    if window < 1 or window & window - 1:
        raise ValueError("window must be a power of two")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, ids = pieces(vocabulary), piece_ids(vocabulary)
        end, base = END_ID.to_bytes(ID_BYTES, "little"), [0]

        def encoded() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                if batch.num_rows:
                    base[0] = batch.column(2)[0].as_py()
                for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                    yield doc.as_py(), encode(text.as_py(), cut, ids) + end

        rows: list[tuple] = []
        for number, sequence in enumerate(_windows(encoded(), window, pool_size)):
            offset = 0
            for doc, start, part, total in sequence:
                length = len(part) // ID_BYTES
                rows.append((doc, start, length, part, total, base[0] + number, offset))
                offset += length
            if len(rows) >= ROWS_PER_BATCH:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # The partition's number in the high bits makes sequence ids unique without a count.
    first_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 36)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                       first_id.alias("first_id"))
    return rows.mapInArrow(pack, "doc_id bigint, start bigint, length bigint, ids binary, "
                                 "doc_tokens bigint, sequence_id bigint, offset bigint")
