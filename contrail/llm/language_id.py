"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of signs.  A run of letters is bound into one
vector by rotating each letter's vector by its place and multiplying them; the
runs of a text are bundled by adding them up.  A language's prototype bundles its
labelled texts, and a text gets the language whose prototype has the largest
cosine with it.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
RUN = 3
UNKNOWN = "und"
# Bound vectors a worker keeps (4 KB each); when full, the table starts afresh.
KEPT_RUNS = 24_000
# Texts whose runs are counted together before they are bundled; saves time only.
TEXTS_PER_BUNDLE = 500
_CODE_BITS = 21  # a code point


@functools.lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0 (a gap between words)."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.int64, 0x110000)


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of letters of a whole text, word ends included, and their counts."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    if not codes.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]  # one gap between words
    runs = np.zeros(len(codes) - RUN + 1, np.int64)
    for i in range(RUN):
        runs = runs << _CODE_BITS | codes[i:i + len(runs)]
    return np.unique(runs, return_counts=True)


class RunVectors:
    """Bound vectors of letter runs, made on first use."""

    def __init__(self):
        self._row: dict[int, int] = {}
        self._table = np.empty((KEPT_RUNS, DIMENSIONS), np.float32)

    @staticmethod
    @functools.lru_cache(20_000)
    def _letter(code: int, place: int) -> np.ndarray:
        signs = np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1
        return np.roll(signs, place)

    def _bind(self, run: int) -> np.ndarray:
        vector = np.ones(DIMENSIONS, np.int8)
        for place in range(RUN):
            vector = vector * self._letter(run >> place * _CODE_BITS & (1 << _CODE_BITS) - 1, place)
        return vector

    def bundle(self, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the runs' vectors, each times its count."""
        total = np.zeros(DIMENSIONS, np.float64)
        for start in range(0, len(runs), KEPT_RUNS // 2):
            part = runs[start:start + KEPT_RUNS // 2].tolist()
            rows = list(map(self._row.get, part))
            if None in rows:
                if len(self._row) + len(part) > KEPT_RUNS:
                    self._row.clear()
                for run in part:
                    if run not in self._row:
                        self._table[len(self._row)] = self._bind(run)
                        self._row[run] = len(self._row)
                rows = [self._row[run] for run in part]
            total += counts[start:start + len(part)].astype(np.float32) @ self._table[rows]
        return total


@functools.lru_cache(1)
def run_vectors() -> RunVectors:
    """The vectors shared by all tasks of a process."""
    return RunVectors()


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype of unit length per language, in the languages' sorted order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and its cosine, between 0 and 1."""
        runs, counts = letter_runs(text)
        if not len(runs) or not self.languages:
            return UNKNOWN, 0.0
        vector = run_vectors().bundle(runs, counts)
        cosines = self.prototypes @ vector / (np.linalg.norm(vector) or 1.0)
        best = int(np.argmax(cosines))  # ties go to the first language
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0))


def fit_language_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Prototypes from every row of ``labelled(text, lang)`` with a text and a language.

    Each task bundles its texts per language and Spark adds the bundles up, so
    the driver gets one vector per language, whatever the number of texts.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        held: dict[str, list] = defaultdict(list)

        def add_up(lang: str) -> None:
            runs, counts = map(np.concatenate, zip(*held.pop(lang), strict=True))
            distinct, place = np.unique(runs, return_inverse=True)
            sums[lang] += run_vectors().bundle(distinct, np.bincount(place, counts))

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                runs = letter_runs(text.as_py())
                if len(runs[0]):
                    held[lang.as_py()].append(runs)
                    if len(held[lang.as_py()]) >= TEXTS_PER_BUNDLE:
                        add_up(lang.as_py())
        for lang in list(held):
            add_up(lang)
        for lang, vector in sums.items():
            yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                                   pa.array(vector)], ["lang", "place", "total"])

    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sums = (rows.mapInArrow(bundle, "lang string, place int, total double")
            .groupBy("lang", "place").agg(F.sum("total").alias("total"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("v")).collect())
    bundles = {r["lang"]: np.array([x["total"] for x in r["v"]]) for r in sums}
    languages = tuple(sorted(k for k, v in bundles.items() if np.any(v)))
    return LanguageProfiles(languages, np.array([bundles[k] / np.linalg.norm(bundles[k]) for k in languages]))


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id, lang_pred and score (the cosine, 0 to 1).

    A text that is NULL or has no letters gets ``und`` and 0, as does every text
    when no language was learnt.  Repeated rows give repeated results, an empty
    table an empty one; other columns are ignored.  No shuffle.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
