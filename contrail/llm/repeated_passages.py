"""Removing passages that occur earlier in the corpus, whatever documents they lie in.

A byte goes when a string of 100 bytes that covers it also starts earlier.  To
compare all strings of all documents, each is sent to the group of its smallest
hashed 32-byte window: equal strings always share it.  Neighbouring strings mostly
share it too and travel as one stretch, so about one short row per 35 bytes is
shuffled.  Stretches that occur as a whole before are settled by their digest; for
the rest a suffix array of each group gives the longest previous factors.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.groups import whole_groups
from contrail.workspace import checkpoint_root

LENGTH = 100
WINDOW = 32
# Bytes of a text hashed at once, and of stretches sorted at once.
CHUNK = 1 << 20
# Stretches held before copies among them are merged.
MERGE_ROWS = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_PLACE = np.uint64((1 << 21) - 1)  # the low bits of a hash that make room for a place in a chunk
REMOVED, OPEN = 0, 1
NO_ID = -(1 << 63)


@functools.lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(CHUNK + LENGTH, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def stretches(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cuts a text's strings into stretches: their groups, first starts and numbers of strings, chunk by chunk.

    The strings of a stretch share the place of their least window (the leftmost
    of equals), whose hash names the group.  Equal strings have it at the same
    distance from their starts, so they are in one group but never in one stretch,
    and a copied passage is cut alike wherever it stands.
    """
    power, inverse = _powers()
    for offset in range(0, len(data) - LENGTH + 1, CHUNK):
        part = np.frombuffer(data, np.uint8, min(CHUNK + LENGTH - 1, len(data) - offset), offset)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * power[:len(part)])])
        hashes = (sums[WINDOW:] - sums[:-WINDOW]) * inverse[:len(part) - WINDOW + 1]
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
        least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        width, full = 1, LENGTH - WINDOW + 1
        while width < full:
            step = min(width, full - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        counts = np.diff(np.append(starts, len(least)))
        groups = hashes[(least[starts] & _PLACE).astype(np.int64)].view(np.int64)
        yield groups, starts + offset, counts


def _first_of_equals(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Which of the sorted rows differ from the row before: equal rows come from copies of one text and id."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))


def merge_copies(rows: np.ndarray, settled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keeps the first of equal stretches; the others need no comparison and join the settled runs.

    ``rows`` has the lines group, digest, doc_id, key, start and n, ``settled`` the last
    four.  Runs that touch become one, so repetitive text leaves few.
    """
    rows = rows[:, np.lexsort(rows[4::-1])]
    rows = rows[:, _first_of_equals(rows)]
    again = np.append(False, np.all(rows[:2, 1:] == rows[:2, :-1], axis=0))
    runs = np.hstack([settled, rows[2:, again]])
    if runs.size:
        runs = runs[:, np.lexsort(runs[2::-1])]
        end = runs[2] + runs[3]
        apart = np.any(runs[:2, 1:] != runs[:2, :-1], axis=0) | (runs[2, 1:] > end[:-1])
        first = np.flatnonzero(np.append(True, apart))
        end = np.maximum.reduceat(end, first)
        runs = runs[:, first]
        runs[3] = end - runs[2]
    return rows[:, ~again], runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of the texts with a digest of their bytes; copies within a batch are settled here."""
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        held, count, enough = [np.empty((6, 0), np.int64)], 0, MERGE_ROWS
        settled = np.empty((4, 0), np.int64)
        for doc, key, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            for group, start, n in stretches(text):
                ends = zip(start.tolist(), (start + n + LENGTH - 1).tolist(), strict=True)
                digests = np.fromiter((digest(text[a:b]) for a, b in ends), np.uint64, len(start)).view(np.int64)
                held.append(np.stack([group, digests, np.full(len(n), doc), np.full(len(n), key), start, n]))
                count += len(n)
                if count > enough:
                    rows, settled = merge_copies(np.hstack(held), settled)
                    held, count = [rows], rows.shape[1]
                    enough = max(MERGE_ROWS, 2 * count)
        if count:
            rows, settled = merge_copies(np.hstack(held), settled)
            # Settled runs meet no others: they travel under a number of their document's own.
            runs = np.vstack([settled[0] ^ settled[1], settled[1], settled])
            columns = [pa.array(c) for c in np.hstack([rows, runs])]
            flags = np.repeat([False, True], [rows.shape[1], runs.shape[1]])
            yield pa.record_batch([*columns, pa.array(flags)], ["group", "digest", "doc_id", "key", "start", "n", "settled"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the sorted stretches: those to remove, and those that a group's other ones may overlap."""
    for table in whole_groups(batches, 1, 50_000):
        group, digest, doc, key, start, n, settled = (c.to_numpy() for c in table.columns)
        # Settled rows come last within equal (group, digest) and never stand for others.
        new_group = np.append(True, group[1:] != group[:-1])
        new_text = new_group | np.append(True, digest[1:] != digest[:-1])
        first = new_text & ~settled
        size = np.add.reduceat(first.astype(np.int64), np.flatnonzero(new_group))
        alone = np.repeat(size < 2, np.diff(np.append(np.flatnonzero(new_group), len(group))))
        kind = np.where(first, OPEN, REMOVED)
        keep = ~(first & alone) & _first_of_equals((group, digest, settled, doc, key, start))
        if keep.any():
            yield pa.record_batch([pa.array(c[keep]) for c in (kind, group, doc, key, start, n)],
                                  ["kind", "group", "doc_id", "key", "start", "n"])


def later_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the given strings of ``LENGTH`` bytes have a previous factor of that length.

    Sorts the suffixes at ``starts`` by their first ``LENGTH`` bytes (doubling the
    compared length each time) and then by position.  The previous smaller
    position in that order is then the neighbour before, when it agrees in all the
    bytes; the next smaller one never does.
    """
    rank, length = np.append(data, np.zeros(LENGTH, np.uint8)).astype(np.int64), 1
    while length < 4:
        rank = rank[:-length] << 8 * length | rank[length:]
        length *= 2
    while length < LENGTH:
        step = min(length, LENGTH - length)
        _, rank = np.unique(rank, return_inverse=True)
        rank = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        length += step
    rank = rank[starts]
    order = np.argsort(rank, kind="stable")
    later = np.zeros(len(starts), bool)
    later[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    return later


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings to remove among sorted stretches (group, doc_id, key, start, n, bytes), as runs."""
    for table in whole_groups(batches, 1, CHUNK // (2 * LENGTH)):
        table = table.filter(pa.array(_first_of_equals(table.column(i).to_numpy() for i in range(4))))
        doc, key, start, n = (table.column(i).to_numpy() for i in range(1, 5))
        data = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        begin = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
        later = later_strings(data, begin[row] + within)
        row, within = row[later], within[later]
        if len(row):
            run = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (within[1:] != within[:-1] + 1)))
            yield pa.record_batch([pa.array(doc[row[run]]), pa.array(key[row[run]]), pa.array(start[row[run]] + within[run]),
                                   pa.array(np.diff(np.append(run, len(row))))], ["doc_id", "key", "start", "n"])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that their runs of strings cover; rows are sorted by doc_id and key."""
    before = None
    for batch in batches:
        out = []
        for doc, key, text, runs in zip(*(batch.column(i) for i in range(4)), strict=True):
            data, kept, at, removed, spans = text.as_py(), [], 0, 0, 0
            found = [(r["start"], r["n"]) for r in runs.as_py() or ()]
            # A further copy of the same text under the same id repeats the first one whole.
            again, before = before == (doc, key), (doc, key)
            if again and len(data) >= LENGTH:
                found = [(0, len(data) - LENGTH + 1)]
            end = -1
            for run in sorted(found):
                a, b = run[0], run[0] + run[1] + LENGTH - 1
                if a > end:
                    spans += 1
                    kept.append(data[at:a])
                removed += max(0, b - max(a, end))
                at = end = max(end, b)
            kept.append(data[at:])
            out.append((doc.as_py(), len(data), removed, spans, b"".join(kept)))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*out, strict=True) if out else [[]] * 5
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id, n_bytes, n_removed, n_spans and kept (binary).

    ``kept`` holds the text's UTF-8 bytes without those covered by a string of
    ``LENGTH`` bytes that also starts earlier: in a document with a smaller
    doc_id, or before in the same one.  Strings are judged on the texts as given
    and never cross documents; ``n_spans`` counts the removed runs.  A NULL text
    counts as empty; shorter texts stay whole.  Every row is a document: rows that
    share a doc_id are ordered by a digest of their texts, and a NULL doc_id comes
    first.  An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    # Ids that cannot be NULL keep both joins below on one and the same shuffle of the texts.
    # The key is computed from the row, so a repeated task gives the same one.
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(data).alias("key"), data.alias("data"))
    place = "doc_id bigint, key bigint, start bigint, n bigint"
    cut = rows.mapInArrow(_cut, f"group bigint, digest bigint, {place}, settled boolean")
    settled = (cut.repartition("group").sortWithinPartitions("group", "digest", "settled", "doc_id", "key", "start")
               .mapInArrow(_settle, f"kind bigint, group bigint, {place}").checkpoint())

    by_id = rows.repartition("doc_id", "key")
    same = (F.col("doc_id") == F.col("d")) & (F.col("key") == F.col("k"))
    ids = F.col("doc_id").alias("d"), F.col("key").alias("k")
    still_open = settled.where(F.col("kind") == OPEN).select(*ids, "group", "start", "n")
    bytes_ = F.substring("data", (F.col("start") + 1).cast("int"), (F.col("n") + LENGTH - 1).cast("int"))
    texts = by_id.join(still_open, same).select("group", "doc_id", "key", "start", "n", bytes_.alias("data"))
    factors = (texts.repartition("group").sortWithinPartitions("group", "doc_id", "key", "start")
               .mapInArrow(_factors, place))
    runs = (settled.where(F.col("kind") == REMOVED).select("doc_id", "key", "start", "n").unionAll(factors)
            .groupBy(*ids).agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    cleaned = (by_id.join(runs, same, "left").select("doc_id", "key", "data", "runs").sortWithinPartitions("doc_id", "key")
               .mapInArrow(_clean, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
