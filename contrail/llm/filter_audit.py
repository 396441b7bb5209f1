"""How text filters interact: what each removes in every order they could run in.

A document's failures form a mask with one bit per filter.  Per part of the corpus,
the masks' counts become a decision diagram: every level asks one filter, and every
node knows how many documents reach it.  Following the passing branches from the
root gives what each filter removes in the diagram's order.  Swapping two adjacent
levels gives the next order, so all orders follow from one diagram.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = "#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A: short, B: repetitive, C: capitals, D: symbols, E: copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

# Weights of a set of documents: how many, how many of good quality, how many toxic.
Weights = tuple[int, int, int]

AUDIT_SCHEMA = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_failures(text: str) -> int:
    """The mask of the filters A to D that a whole text fails."""
    data = text.encode("utf-8")
    words = data.split()  # ASCII white space
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITAL_PERCENT * len(text), any(s in text for s in SYMBOLS))
    return sum(f << i for i, f in enumerate(failed))


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions to swap with the next one, so that n items pass through every order once."""
    if n < 2:
        return
    up, others = range(n - 1), adjacent_swaps(n - 1)
    for sweep, shift in cycle([(up[::-1], 1), (up, 0)]):
        yield from sweep
        swap = next(others, None)
        if swap is None:
            return
        yield swap + shift


class FailureDiagram:
    """A decision diagram of failure masks; equal branches are stored once.

    A node is a number.  ``weights`` holds the documents that reach it and
    ``branches`` its passing and its failing child.
    """

    def __init__(self, counts: dict[int, Weights], n_filters: int):
        self.weights: list[Weights] = []
        self.branches: list[tuple[int, int]] = []
        self._numbers: dict[tuple, int] = {}
        level = [self._leaf(counts.get(mask, (0, 0, 0))) for mask in range(1 << n_filters)]
        while len(level) > 1:  # the highest bit is asked last
            half = len(level) // 2
            level = [self._node(level[i], level[i + half]) for i in range(half)]
        self.root = level[0]
        self.order = list(range(n_filters))

    def _add(self, key: tuple, weights: Weights, branches: tuple[int, int]) -> int:
        if key not in self._numbers:
            self._numbers[key] = len(self.weights)
            self.weights.append(weights)
            self.branches.append(branches)
        return self._numbers[key]

    def _leaf(self, weights: Weights) -> int:
        return self._add(("leaf", *weights), weights, (-1, -1))

    def _node(self, passed: int, failed: int) -> int:
        both = tuple(a + b for a, b in zip(self.weights[passed], self.weights[failed], strict=True))
        return self._add((passed, failed), both, (passed, failed))

    def _swapped(self, node: int, level: int) -> int:
        passed, failed = self.branches[node]
        if level:
            return self._node(self._swapped(passed, level - 1), self._swapped(failed, level - 1))
        (pp, pf), (fp, ff) = self.branches[passed], self.branches[failed]
        return self._node(self._node(pp, fp), self._node(pf, ff))

    def swap(self, level: int) -> None:
        """Asks the filters of ``level`` and the next one in the other order."""
        self.root = self._swapped(self.root, level)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[int, Weights, Weights]]:
        """Per filter in order: its number, what passes it and what it removes."""
        found, node = [], self.root
        for number in self.order:
            passed, failed = self.branches[node]
            found.append((number, self.weights[passed], self.weights[failed]))
            node = passed
        return found


def audit_masks(counts: dict[int, Weights], names: Sequence[str] = FILTERS) -> list[tuple]:
    """All orders' steps for one part, as ``AUDIT_SCHEMA`` without ``part``."""
    diagram = FailureDiagram(counts, len(names))
    orders = [(tuple(diagram.order), diagram.steps())]
    for level in adjacent_swaps(len(names)):
        diagram.swap(level)
        orders.append((tuple(diagram.order), diagram.steps()))
    failing, alone, shapley = {}, {}, dict.fromkeys(range(len(names)), 0)
    for _, steps in orders:
        failing[steps[0][0]] = steps[0][2][0]  # the first filter removes all that fail it
        alone[steps[-1][0]] = steps[-1][2][0]  # the last one only what passes all others
        for number, _, removed in steps:
            shapley[number] += removed[0]
    return [("".join(names[i] for i in order), step, passed[0], removed[0], failing[number] - removed[0],
             alone[number], removed[1], removed[2], shapley[number])
            for order, steps in sorted(orders) for step, (number, passed, removed) in enumerate(steps, 1)]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, n, good and toxic: documents per part (language) and failure mask.

    Copies are found on digests of whole texts.  Equal texts fail the same text
    filters, so they are counted per text first, however many there are; one of
    them, the one with the smallest doc_id, then does not count as a copy.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("part"),
                pa.array([text_failures(t) for t in texts], pa.int32()),
                pa.array([hashlib.sha256(t.encode("utf-8")).digest() for t in texts], pa.binary()),
            ], ["doc_id", "part", "mask", "digest"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    judged = rows.mapInArrow(judge, "doc_id bigint, part string, mask int, digest binary")
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("labelled_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("int").alias("toxic"))
    marked = judged.join(marks, F.col("doc_id") == F.col("labelled_id"), "left").fillna(0, ["good", "toxic"])
    texts = marked.groupBy("digest", "mask", "part", "good", "toxic").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("least"))
    earliest = Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), "part", "good", "toxic")
    first = (F.row_number().over(earliest) == 1).cast("bigint")
    split = texts.withColumn("first", first).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask").alias("mask"), F.col("first").alias("n")),
        F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("n") - F.col("first")).alias("n")))))
    return split.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                             F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five text filters remove, per part of the corpus, order of filters and step.

    ``docs(doc_id, text, lang)`` are judged whole; ``labels(doc_id, quality, toxic)``
    tell which lost documents were good or toxic, missing ones neither.  A part is a
    language; NULL joins the empty one.  A NULL text is empty.  A document is a copy
    when one with a smaller doc_id has the same text; rows without an id come last,
    and of rows that repeat an id and its text all but one are copies.  An empty
    table gives an empty result; other columns are ignored.

    Per part there is a row for every order and step, zeros included: kept, removed,
    redundant (failing this filter but removed before), unique_fails (failing no
    other filter), good_lost and toxic_lost (among those removed here) and shapley
    (the filter's removals summed over all orders).
    """
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in AUDIT_SCHEMA.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                counts = {m["mask"]: (m["n"], m["good"], m["toxic"]) for m in row["masks"]}
                columns = list(zip(*((row["part"], *step) for step in audit_masks(counts)), strict=True))
                kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * (len(names) - 3)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    # A part has one entry per mask at most.
    parts = failure_counts(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return parts.mapInArrow(steps, AUDIT_SCHEMA)
