"""Scoring texts with a language model of word pairs kept in a counting Bloom filter.

Training counts words and pairs of neighbours over the whole corpus.  Their
quantised counts go into a filter (see ``count_filter``) that is broadcast to the
workers in pieces; scoring a word asks the filter for its pair and blends that with
how common the word is by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.count_filter import broadcast_pieces, build_segment, read_pieces, typical_count
from contrail.llm.word_ids import WordIds, joined, totals
from contrail.workspace import checkpoint_root

# Ends a text; no word holds a line break.
END = b"\n"
# Weight of a word's own share against the pairs seen after the word before it.
PRIOR = 50.0
# A word is common when it makes up at least this share of all training tokens, so there
# are two million common words at most; each worker holds them with exact counts.
COMMON_SHARE = 1 / 2_000_000
# Distinct entries a task holds before it hands them over.
HELD_ENTRIES = 3_000_000
BLOCK_TOKENS = 1_000_000

COUNTS_SCHEMA = "segment int, words binary, word_counts binary, pairs binary, pair_counts binary"
MODEL_SCHEMA = "word bigint, n bigint, segment int, size bigint, bits binary"


def text_tokens(text: str, ids: WordIds) -> np.ndarray:
    """The numbers of a text's words in lower case (A-Z only), and of its end."""
    return ids.of([*text.encode("utf-8").lower().split(), END])


def _blocks(batches: Iterator[pa.RecordBatch], ids: WordIds) -> Iterator[tuple[list[int], np.ndarray]]:
    """The lengths and the tokens of consecutive texts, about ``BLOCK_TOKENS`` at a time."""
    held, size = [], 0
    for batch in batches:
        for text in batch.column("text"):
            held.append(text_tokens(text.as_py(), ids))
            size += len(held[-1])
            if size >= BLOCK_TOKENS:
                yield list(map(len, held)), np.concatenate(held)
                held, size = [], 0
    if held:
        yield list(map(len, held)), np.concatenate(held)


def _pairs(tokens: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one and the number of the pair.  The first word of a text follows an end."""
    before = np.concatenate([np.array([end], np.uint64), tokens[:-1]])
    return before, joined(before, tokens)


def _count_grams(texts: DataFrame, n_segments: int) -> DataFrame:
    """Counts of words and pairs, as ``COUNTS_SCHEMA``: per task a row for every segment of the filter."""
    def dealt(grams: tuple) -> list[tuple[np.ndarray, np.ndarray]]:
        ids, counts = grams
        segment = ids % np.uint64(n_segments)
        order = np.argsort(segment, kind="stable")
        cuts = np.searchsorted(segment[order], np.arange(1, n_segments, dtype=np.uint64))
        return list(zip(np.split(ids[order], cuts), np.split(counts[order], cuts), strict=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()

        def hand_over(held: list) -> pa.RecordBatch:
            columns = [list(range(n_segments))]
            for grams in held:
                parts = dealt(grams)
                columns += [[a.tobytes() for a, _ in parts], [n.astype(np.int64).tobytes() for _, n in parts]]
            return pa.record_batch([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
                                   [f.split()[0] for f in COUNTS_SCHEMA.split(", ")])

        empty = (np.empty(0, np.uint64), np.empty(0, np.int64))
        held = [empty, empty]
        for _, tokens in _blocks(batches, ids):
            new = [np.unique(grams, return_counts=True) for grams in (tokens, _pairs(tokens, ids[END])[1])]
            held = [totals([a, b], [m, n]) for (a, m), (b, n) in zip(held, new, strict=True)]
            if len(held[1][0]) >= HELD_ENTRIES:
                yield hand_over(held)
                held = [empty, empty]
        if len(held[0][0]):
            yield hand_over(held)

    return texts.mapInArrow(count, COUNTS_SCHEMA)


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each segment; returns its words with their counts, and its bits."""
    names = [f.split()[0] for f in MODEL_SCHEMA.split(", ")]
    parts: dict[int, list[list]] = {}
    for batch in batches:
        for segment, *grams in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held = parts.setdefault(segment, [[], [], [], []])
            for column, data, kind in zip(held, grams, (np.uint64, np.int64) * 2, strict=True):
                column.append(np.frombuffer(data, kind))
    for segment in list(parts):
        words, word_counts, pairs, pair_counts = parts.pop(segment)
        words, word_counts = totals(words, word_counts)
        pairs, pair_counts = totals(pairs, pair_counts)
        size, bits = build_segment(np.concatenate([words, pairs]), np.concatenate([word_counts, pair_counts]))
        none = pa.nulls(len(words))
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(word_counts), none.cast(pa.int32()),
                               none.cast(pa.int64()), none.cast(pa.binary())], names)
        yield pa.record_batch([pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([segment], pa.int32()),
                               pa.array([size]), pa.array([bits], pa.binary())], names)


@dataclass(frozen=True)
class WordPairModel:
    """A trained model: exact word counts as a table, pairs as pieces of a filter."""

    words: DataFrame  # word, n
    n_tokens: int
    n_words: int
    common: Broadcast  # numbers and counts of the common words, sorted by number
    rare_share: float  # probability of each word that is not common, unknown ones included
    pieces: tuple[Broadcast, ...]


def train(texts: DataFrame) -> WordPairModel:
    """Learns from every row of ``texts(text)``; a NULL text is empty.

    The counts are written to the checkpoint folder.  The driver sees the common words
    (see ``COMMON_SHARE``) and one piece of the filter at a time.
    """
    spark: SparkSession = texts.sparkSession
    path = f"{checkpoint_root(spark)}/words-{uuid.uuid4().hex}"
    n_segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = _count_grams(rows, n_segments).repartitionById(n_segments, "segment")
    counts.mapInArrow(_build_segments, MODEL_SCHEMA).write.parquet(path)

    model = spark.read.schema(MODEL_SCHEMA).parquet(path)
    words = model.where("word IS NOT NULL").select("word", "n")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") >= COMMON_SHARE * n_tokens).toArrow()
    ids, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(ids)
    # Every word counts once more than it was seen, and so does one unknown word.
    rare = (n_tokens + n_words + 1 - int((n + 1).sum())) / (n_words + 1 - len(n)) / (n_tokens + n_words + 1)

    pieces = broadcast_pieces(model.where("size IS NOT NULL"), n_segments)
    return WordPairModel(words, n_tokens, n_words, spark.sparkContext.broadcast((ids[order], n[order])), rare, pieces)


def score_texts(docs: DataFrame, model: WordPairModel) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id, n_tokens, n_known, base_score and score.

    Tokens are a text's words and its end; ``n_known`` of them occur in the training
    texts.  ``base_score`` is the log10 probability by exact word counts, one added to
    each; ``score`` that of the word pairs.  A NULL text is empty.  Repeated rows give
    repeated results, an empty table an empty one; other columns are ignored.

    Rare words are looked up by a join, so no worker needs the whole vocabulary.
    """
    total = model.n_tokens + model.n_words + 1
    schema = "row_id bigint, doc_id bigint, n_tokens bigint, known bigint, base double, score double, word bigint, times bigint"
    names = [f.split()[0] for f in schema.split(", ")]
    common, pieces, rare_share = model.common, model.pieces, model.rare_share

    def score_block(tokens: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The count of each token, if common, and its log10 probability after the one before."""
        ids, n = common.value
        at = np.minimum(np.searchsorted(ids, tokens), max(len(ids) - 1, 0))
        counts = np.where(ids[at] == tokens, n[at], 0) if len(ids) else np.zeros(len(tokens), np.int64)
        before, pairs = _pairs(tokens, end)
        # Asked once per distinct pair.
        distinct, place = np.unique(pairs, return_inverse=True)
        levels, history = np.zeros(len(distinct), np.int64), np.zeros(len(tokens), np.int64)
        before_counts = np.append(counts[-1:], counts[:-1]).astype(np.float64)  # the last token is an end
        rare = np.flatnonzero(before_counts == 0)
        rare_ids, rare_levels = before[rare], history[rare]
        for piece in read_pieces(pieces):
            piece.read_levels(distinct, levels)
            piece.read_levels(rare_ids, rare_levels)
        before_counts[rare] = typical_count(rare_levels)
        own = np.where(counts > 0, (counts + 1) / total, rare_share)
        seen = np.minimum(typical_count(levels)[place], before_counts)
        return counts, np.log10((seen + PRIOR * own) / (before_counts + PRIOR))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds()
        for batch in batches:
            done = 0
            for lengths, tokens in _blocks(iter([batch]), words):
                counts, logs = score_block(tokens, words[END])
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
                known = np.add.reduceat((counts > 0).astype(np.int64), starts)
                base = np.add.reduceat(np.where(counts > 0, np.log10((counts + 1) / total), 0.0), starts)
                row_ids, zero = batch.column(0).slice(done, len(lengths)), np.zeros(len(lengths), np.int64)
                # One row per document (its number stands in for a word), and one per rare word.
                yield pa.record_batch([row_ids, batch.column(1).slice(done, len(lengths)), *map(pa.array, (
                    np.array(lengths), known, base, np.add.reduceat(logs, starts), row_ids.to_numpy(), zero))], names)
                rare = np.flatnonzero(counts == 0)
                nothing = np.zeros(len(rare))
                owners = np.repeat(row_ids.to_numpy(), lengths)[rare]
                yield pa.record_batch([pa.array(owners), pa.nulls(len(rare), pa.int64()), *map(pa.array, (
                    nothing.astype(np.int64), nothing.astype(np.int64), nothing, nothing, tokens[rare].view(np.int64),
                    nothing.astype(np.int64) + 1))], names)
                done += len(lengths)

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    scored = rows.mapInArrow(score, schema)
    rare_words = model.words.where(F.col("n") < COMMON_SHARE * model.n_tokens)
    n = F.coalesce("n", F.lit(0))
    found = scored.join(rare_words, "word", "left")
    return found.groupBy("row_id").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10((n + 1) / F.lit(float(total)))).alias("base_score"),
        F.sum("score").alias("score")).drop("row_id")
