"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints of 64 bits that differ in at most 3 differ in at most 1 within one of
their halves.  The anchors of a half are the words of a Hamming code over 31 of
its bits, which covers every value within one bit.  A fingerprint is at home at
the anchor that covers it and visits every anchor within that radius plus one more
bit, so two fingerprints that close always meet at an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.exact_dedup import keep_one_of_each, normalised
from contrail.llm.groups import join_spread, whole_groups
from contrail.workspace import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CODE_BITS = 31
# Fingerprints at home at one anchor beyond which it is split by further bits.
CROWDED = 20_000
_ROWS_AT_ONCE = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one whole text, as an unsigned integer."""
    words = text.encode("utf-8").lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - last)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _ROWS_AT_ONCE):
        rows = hashes[i:i + _ROWS_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_sha256 and fingerprint (a bigint of the same 64 bits) of every row of ``docs(doc_id, text)``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_sha256"), pa.array(prints.view(np.int64))],
                                  ["doc_id", "text_sha256", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(compute, "doc_id bigint, text_sha256 string, fingerprint bigint")


def _half_anchors(half: Column) -> tuple[Column, Column]:
    """The home anchor of a half's 31 code bits, and all anchors it visits.

    A code word is a value whose set bits' places (1 to 31) cancel out under
    exclusive or.  What is left over names the bit to flip, or the pairs of bits.
    """
    masks = [sum(1 << p - 1 for p in range(1, CODE_BITS + 1) if p >> k & 1) for k in range(5)]
    left_over = sum((F.bit_count(half.bitwiseAND(F.lit(m))) % 2 * (1 << k) for k, m in enumerate(masks)), F.lit(0))
    flip = F.array(F.lit(0), *(F.lit(1 << p) for p in range(CODE_BITS))).cast("array<bigint>")
    home = half.bitwiseXOR(F.get(flip, left_over))
    pairs = F.filter(F.sequence(F.lit(0), F.lit(CODE_BITS)), lambda i: i < i.bitwiseXOR(left_over))
    visited = F.transform(pairs, lambda i: half.bitwiseXOR(F.get(flip, i)).bitwiseXOR(F.get(flip, i.bitwiseXOR(left_over))))
    return home, F.when(left_over == 0, F.array(half)).otherwise(visited)


def _at_anchors(print_: Column) -> Column:
    """The anchors of both halves of a fingerprint, as structs of anchor and home."""
    def half(number: int) -> Column:
        bits = F.shiftrightunsigned(print_, 32 * number).bitwiseAND(F.lit((1 << CODE_BITS) - 1))
        home, visited = _half_anchors(bits)
        return F.transform(visited, lambda a: F.struct(
            (a + F.lit(number << CODE_BITS)).alias("anchor"), (a == home).alias("home")))

    return F.concat(half(0), half(1))


def anchored(prints: DataFrame) -> DataFrame:
    """``prints(fingerprint)`` -> anchor, part, fingerprint and home, a row per anchor visited.

    An anchor that is home to more than ``CROWDED`` fingerprints is split.  Two
    fingerprints within 3 bits agree in at least one of the 4 bytes of the other
    half, so meeting once per equal byte (``part``) loses no link.
    """
    # A fingerprint becomes about 30 rows, so even a small table is dealt to all tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(tasks, "fingerprint")
    rows = prints.select("fingerprint", F.explode(_at_anchors(F.col("fingerprint"))).alias("at")).select(
        "at.anchor", "fingerprint", "at.home")
    homes = prints.select(F.explode(F.filter(_at_anchors(F.col("fingerprint")), lambda a: a["home"])).alias("at"))
    crowded = homes.groupBy("at.anchor").count().where(F.col("count") > CROWDED).select("anchor").checkpoint()
    whole = F.lit(-1)
    if crowded.isEmpty():
        return rows.select("anchor", whole.alias("part"), "fingerprint", "home")
    other = F.when(F.col("anchor") < 1 << CODE_BITS, 32).otherwise(0)
    parts = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: i * 256 + F.call_function(
        "shiftrightunsigned", F.col("fingerprint"), (other + i * 8).cast("int")).bitwiseAND(F.lit(255)).cast("int"))
    split = rows.join(crowded, "anchor", "left_semi").select("anchor", F.explode(parts).alias("part"), "fingerprint", "home")
    return split.unionByName(rows.join(crowded, "anchor", "left_anti").withColumn("part", whole))


def link_group(homes: np.ndarray, visitors: np.ndarray, distance: int) -> list[tuple[np.ndarray, int]]:
    """Links among the distinct fingerprints (uint64) of one anchor, as (members, centre) stars.

    Every home is compared with all others once.  Homes found join the search and
    leave the rest, so a dense group shrinks fast and gives one link per member,
    not one per pair.
    """
    stars, rest = [], homes
    while len(rest):
        centre, rest = rest[0], rest[1:]
        found, search, guests = [], [centre], np.zeros(len(visitors), bool)
        while search:
            x = search.pop()
            near = np.bitwise_count(rest ^ x) <= distance
            if near.any():
                search.extend(rest[near])
                found.append(rest[near])
                rest = rest[~near]
            # A visitor may belong to several centres and so link them: it stays.
            guests |= np.bitwise_count(visitors ^ x) <= distance
        if found or guests.any():
            stars.append((np.concatenate([*found, visitors[guests]]), centre))
    return stars


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links u, v that connect all distinct ``prints(fingerprint)`` within ``distance`` bits.

    Pairs are compared per anchor; what comes out connects the same fingerprints
    as all close pairs do, with at most one link per fingerprint and centre.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"anchors cover distances up to {MAX_DISTANCE}")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
            starts, ends = np.append(0, edges), np.append(edges, len(rows))
            out = []
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
                own = rows[a:b, 3] == 1
                if own.any():
                    values = rows[a:b, 2].view(np.uint64)
                    out += link_group(values[own], values[~own], distance)
            if out:
                u = np.concatenate([members for members, _ in out])
                v = np.repeat(np.array([c for _, c in out], np.uint64), [len(members) for members, _ in out])
                yield pa.record_batch([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

        for table in whole_groups(batches, 2):
            yield from links(np.stack([c.to_numpy() for c in table.columns], axis=1))

    rows = anchored(prints).select("anchor", "part", "fingerprint", F.col("home").cast("int").alias("home"))
    # Integers of both widths end up in one matrix of 64 bits.
    return (rows.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInArrow(link, "u bigint, v bigint"))


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``fingerprints`` with root, the same value throughout a group of near copies, and component_id."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")).checkpoint()
    parts = connected_components(near_links(distinct.select("fingerprint"), distance))
    placed = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first_id", "n_docs")
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_spread(prints, placed.join(least, "root").drop("first_id"), "fingerprint", "n_docs")


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id, fingerprint and component_id.

    A text's fingerprint sums up the hashes of all its runs of ``shingle_words``
    words.  Documents link when their fingerprints differ in at most ``distance``
    bits; component_id is the smallest doc_id that such links reach, NULL if no
    document reached has one.  Texts without words (NULL, empty) have fingerprint
    zero and link like any other.  Repeated rows give repeated results, an empty
    table an empty one; other columns are ignored.
    """
    return _grouped(docs, shingle_words, distance).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row per group of near copies, in the same columns.

    The row with the smallest doc_id stays; rows without an id come last, and of
    rows that share an id the one whose text has the smallest digest comes first.
    NULL and empty texts have fingerprint zero, as in ``near_duplicates``; an empty table stays empty.
    """
    groups = _grouped(docs, shingle_words, distance).select("doc_id", "text_sha256", "root").checkpoint()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256")
    first = groups.groupBy("root").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = join_spread(groups, first, "root", "n").where("n > 1")
    return keep_one_of_each(docs, copies.select("doc_id", "text_sha256", (rank == F.col("first")).alias("kept")))
