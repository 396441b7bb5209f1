"""Phrases whose words belong together, from exact counts over the whole corpus.

Phrases are counted length by length.  A phrase can only be frequent if both phrases
that it contains with one word less are, so each pass over the texts counts just
those; a filter of the frequent shorter phrases tells which.

A task counts in a burst trie: array containers below a shallow trie of words.  When
it is full, whole subtrees leave as sorted runs, and the runs of each prefix are
merged by one task.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.count_filter import broadcast_pieces, build_segment, read_pieces
from contrail.llm.word_ids import WordIds, joined, mixed
from contrail.workspace import checkpoint_root

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes when a longer one makes up this percentage of its occurrences.
COVERED_PERCENT = 80
REPORTED = 2000
UNKNOWN = "und"

# Marks and line ends that no phrase crosses; all become the first of them.
_STOPS = b".,;:!?\n\x0b\x0c\r"
_STOP = _STOPS[:1]
_TO_STOP = bytes.maketrans(_STOPS, _STOP * len(_STOPS))
BLOCK_WORDS = 500_000
# Distinct words a task holds before it hands them over.
HELD_WORDS = 600_000
# Distinct phrases a task holds; beyond it, the largest subtrees leave.
HELD_PHRASES = 1_200_000
# Entries beyond which a container bursts into one per leading byte.
BURST = 16_384

RUN_SCHEMA = "part int, firsts binary, rests binary, counts binary"
FREQUENT_SCHEMA = "first bigint, rest bigint, id bigint, n bigint"
_TOP = np.uint64(56)


def words_and_stops(text: str) -> list[bytes]:
    """The words of a whole text in lower case (A-Z only), with a stop wherever a phrase ends."""
    return text.encode("utf-8").lower().translate(_TO_STOP).replace(_STOP, b" . ").split()


Phrases = tuple[np.ndarray, np.ndarray, np.ndarray]  # numbers of the first words and of the rests, and counts


def _summed(firsts: np.ndarray, rests: np.ndarray, counts: np.ndarray) -> Phrases:
    """Each phrase once, with the sum of its counts."""
    ids = joined(firsts, rests)
    order = np.argsort(ids)
    ids = ids[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    one = order[starts]
    return firsts[one], rests[one], np.add.reduceat(counts[order], starts)


def _by_byte(phrases: Phrases, column: int) -> Iterator[tuple[int, Phrases]]:
    """The phrases that share the leading byte of a column, for each such byte."""
    leading = (phrases[column] >> _TOP).astype(np.uint8)
    order = np.argsort(leading, kind="stable")
    firsts, rests, counts = (c[order] for c in phrases)
    cuts = np.searchsorted(leading[order], np.arange(257)).tolist()
    for byte, (start, end) in enumerate(pairwise(cuts)):
        if start < end:
            yield byte, (firsts[start:end], rests[start:end], counts[start:end])


class BurstTrie:
    """Counts of phrases, each known by its first word's number and the number of the rest.

    A subtree holds the phrases whose first words share a leading byte.  Its containers
    are arrays, so that a block of phrases is added with a few whole-array steps.
    """

    def __init__(self):
        self._subtrees: dict[int, dict[int, Phrases]] = {}  # one container, or one per leading byte of the rests
        self._burst: set[int] = set()
        self.size = 0

    def add(self, firsts: np.ndarray, rests: np.ndarray, counts: np.ndarray) -> None:
        """Adds distinct phrases."""
        for byte, new in _by_byte((firsts, rests, counts), 0):
            boxes = self._subtrees.setdefault(byte, {})
            for place, more in _by_byte(new, 1) if byte in self._burst else [(0, new)]:
                held = boxes.get(place)
                boxes[place] = _summed(*map(np.concatenate, zip(held, more, strict=True))) if held else more
                self.size += len(boxes[place][0]) - (len(held[0]) if held else 0)
            if byte not in self._burst and len(boxes[0][0]) > BURST:
                self._subtrees[byte] = dict(_by_byte(boxes[0], 1))
                self._burst.add(byte)

    def take(self, keep: int = 0) -> Phrases:
        """Removes whole subtrees, the largest first, until ``keep`` phrases are left at most."""
        taken = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        for byte in sorted(self._subtrees, key=lambda b: -sum(len(box[0]) for box in self._subtrees[b].values())):
            if self.size <= keep:
                break
            boxes = self._subtrees.pop(byte).values()
            self._burst.discard(byte)
            self.size -= sum(len(box[0]) for box in boxes)
            taken.extend(boxes)
        firsts, rests, counts = map(np.concatenate, zip(*taken, strict=True))
        return firsts, rests, counts


def _sorted_runs(firsts: np.ndarray, rests: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Phrases as one sorted run per prefix partition.

    The prefix is the first word and a byte of the rest, so a very common word is
    merged by many tasks.
    """
    part = mixed(firsts + (rests >> _TOP)) % np.uint64(parts)
    order = np.lexsort((rests, firsts, part))
    cuts = np.searchsorted(part[order], np.arange(1, parts, dtype=np.uint64))
    runs = [[a.tobytes() for a in np.split(column[order], cuts)] for column in (firsts, rests, counts)]
    return pa.record_batch([pa.array(range(parts), pa.int32()), *(pa.array(r, pa.binary()) for r in runs)],
                           ["part", "firsts", "rests", "counts"])


def _merge_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The phrases of each prefix partition that occur ``least`` times in all runs together."""
    runs: dict[int, list] = {}
    for batch in batches:
        for part, *run in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            runs.setdefault(part, []).append([np.frombuffer(d, t) for d, t in zip(run, (np.uint64, np.uint64, np.int64), strict=True)])
    for part in list(runs):
        firsts, rests, counts = map(np.concatenate, zip(*runs.pop(part), strict=True))
        if not len(firsts):
            continue
        firsts, rests, counts = _summed(firsts, rests, counts)
        firsts, rests, counts = (c[counts >= least] for c in (firsts, rests, counts))
        columns = [firsts.view(np.int64), rests.view(np.int64), joined(firsts, rests).view(np.int64), counts]
        yield pa.record_batch(list(map(pa.array, columns)), ["first", "rest", "id", "n"])


def _word_counts(texts: DataFrame) -> DataFrame:
    """lang, word and n over ``texts(text, lang)``; a NULL word stands for all words of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        size = 0

        def hand_over() -> Iterator[pa.RecordBatch]:
            for lang, own in held.items():
                own.pop(_STOP, None)
                words = pa.array([None, *own], pa.binary()).cast(pa.string())
                yield pa.record_batch([pa.repeat(pa.scalar(lang), len(words)), words, pa.array([own.total(), *own.values()], pa.int64())],
                                      ["lang", "word", "n"])

        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                own = held.setdefault(lang.as_py(), Counter())
                size -= len(own)
                own.update(words_and_stops(text.as_py()))
                size += len(own)
                if size >= HELD_WORDS:
                    yield from hand_over()
                    held, size = {}, 0
        yield from hand_over()

    return texts.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _frequent_runs(texts: DataFrame, n_words: int, shorter: Sequence[Broadcast], parts: int) -> DataFrame:
    """Sorted runs of the phrases of ``n_words`` words whose shorter parts are all in the filter ``shorter``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids = BurstTrie(), {}

        def add(words: np.ndarray, inside: np.ndarray) -> None:
            """``inside`` is false at stops."""
            rests, free = words, inside
            for _ in range(n_words - 2):  # the phrases with one word less, by their start
                rests, free = joined(words[:len(rests) - 1], rests[1:]), inside[:len(free) - 1] & free[1:]
            places = np.flatnonzero(free)
            distinct, at = np.unique(rests[places], return_inverse=True)
            levels = np.zeros(len(distinct), np.int64)
            for piece in read_pieces(shorter):
                piece.read_levels(distinct, levels)
            frequent = np.zeros(len(rests), bool)
            frequent[places] = levels[at] > 0
            starts = np.flatnonzero(frequent[:-1] & frequent[1:])
            firsts, rests = words[starts], rests[starts + 1]
            _, one, counts = np.unique(joined(firsts, rests), return_index=True, return_counts=True)
            trie.add(firsts[one], rests[one], counts)

        held, size = [], 0
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                lang = lang.as_py()
                if lang not in ids:
                    ids = {} if len(ids) >= 50 else ids  # a table per language, a few at a time
                    ids[lang] = WordIds(_scope(lang))
                found = ids[lang].of([*words_and_stops(text.as_py()), _STOP])
                held.append((found, found != ids[lang][_STOP]))
                size += len(found)
                if size >= BLOCK_WORDS:
                    add(*map(np.concatenate, zip(*held, strict=True)))
                    held, size = [], 0
                    if trie.size > HELD_PHRASES:
                        yield _sorted_runs(*trie.take(HELD_PHRASES // 2), parts)
        if held:
            add(*map(np.concatenate, zip(*held, strict=True)))
        if trie.size:
            yield _sorted_runs(*trie.take(), parts)

    return texts.mapInArrow(count, RUN_SCHEMA)


def _scope(lang: str) -> bytes:
    return lang.encode("utf-8") + b"\n"


def _filter_of(phrases: DataFrame, parts: int) -> tuple[Broadcast, ...]:
    """A filter that holds the ``id`` of each row."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([np.empty(0, np.uint64), *(b.column(0).to_numpy().view(np.uint64) for b in batches)])
        segment = ids % np.uint64(parts)
        for number in np.unique(segment).tolist():
            own = ids[segment == number]
            size, bits = build_segment(own, np.ones(len(own), np.int64))
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([size]), pa.array([bits], pa.binary())],
                                  ["segment", "size", "bits"])

    # The remainder of the unsigned number.
    number = F.col("id").cast("decimal(20,0)") + F.when(F.col("id") < 0, F.lit(str(2**64)).cast("decimal(20,0)")).otherwise(0)
    dealt = phrases.select("id").repartitionById(parts, (number % parts).cast("int"))
    return broadcast_pieces(dealt.mapInArrow(build, "segment int, size bigint, bits binary").checkpoint(), parts)


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, least: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """The phrases of ``docs(text, lang)`` that occur ``least`` times in their language, and all word totals.

    Returns lang, phrase (words joined by spaces), size (in words) and n; and lang and
    n.  Counts are exact: the filters only let more through than needed.  Each
    length is written to the checkpoint folder before the next one starts.
    """
    spark = docs.sparkSession
    root = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [WordIds(_scope(lang))[word.encode("utf-8")]
                   for lang, word in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(np.array(ids, np.uint64).view(np.int64))], ["lang", "phrase", "n", "id"])

    _word_counts(texts).where((F.col("n") >= least) | F.col("word").isNull()).write.parquet(f"{root}/0")
    words = spark.read.parquet(f"{root}/0")
    (words.where("word IS NOT NULL").select("lang", F.col("word").alias("phrase"), "n")
     .mapInArrow(numbered, "lang string, phrase string, n bigint, id bigint").write.parquet(f"{root}/1"))
    levels = [spark.read.parquet(f"{root}/1")]
    for n_words in range(2, max_words + 1):
        runs = _frequent_runs(texts, n_words, _filter_of(levels[-1], parts), parts)
        found = runs.repartitionById(parts, "part").mapInArrow(lambda b: _merge_runs(b, least), FREQUENT_SCHEMA)
        first = levels[0].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("word"))
        rest = levels[-1].select(F.col("id").alias("rest"), "phrase")
        phrase = F.concat_ws(" ", "word", "phrase").alias("phrase")
        found.join(first, "first").join(rest, "rest").select("lang", phrase, "n", "id").write.parquet(f"{root}/{n_words}")
        levels.append(spark.read.parquet(f"{root}/{n_words}"))
    sized = [level.select("lang", "phrase", F.lit(i).alias("size"), "n") for i, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionAll, sized), words.where("word IS NULL").select("lang", "n")


def collocations(docs: DataFrame, *, max_words: int = MAX_WORDS, least: int = MIN_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of ``docs(text, lang)`` that hold together best, per language, as lang, rank, phrase, a, l, r, n and score.

    A phrase of two or more words that occurs ``a`` times, ``least`` at least, is cut
    where its parts hold together worst: score is 2,000,000 * a / (l + r), rounded
    down, with l and r the occurrences of the parts.  Phrases that mostly occur
    inside a longer one are left out.  ``n`` counts all words of the language.
    Phrases lie within one stretch between punctuation marks or line ends; A-Z
    count as a-z.  A NULL lang is ``und``, a NULL text is empty, repeated rows
    count each time, an empty table gives an empty result; other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, max_words, least)
    exact = "decimal(20,0)"  # products may pass 64 bits
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def side(name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("l_part"),
                        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("r_part"))
    score = F.expr(f"CAST(CAST(a AS {exact}) * 2000000 DIV (CAST(l AS {exact}) + CAST(r AS {exact})) AS BIGINT)")
    scored = (parts.join(side("l"), ["lang", "l_part"]).join(side("r"), ["lang", "r_part"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    # Every shorter phrase inside a candidate, with the candidate's count.
    inside = candidates.where("size > 2").select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size"))
    inside = inside.select("lang", "a", "words", "part_size", F.explode(
        F.sequence(F.lit(1), F.size("words") - F.col("part_size") + 1)).alias("start"))
    longer = inside.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("part_size")), " ").alias("phrase")).agg(
        F.max("a").alias("longer"))
    covered = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * COVERED_PERCENT
    left = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= reported)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
