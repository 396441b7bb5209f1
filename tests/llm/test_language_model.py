"""The counting filter and the language model against exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from contrail.llm import count_filter, language_model

WORDS = ["the", "River", "rose", "over", "old", "bridge", "é", "42,", "x" * 50]


def _texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [" \n".join(rng.choices(WORDS, weights=range(9, 0, -1), k=rng.randint(0, 60))) for _ in range(n)]
    return [None, "", " \t", "unknown words only", " ".join(WORDS * 4000), *texts, *texts[:5]]


def _tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lower.split(), "\n"]


def test_filter_levels_are_never_too_low():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << 63, 20_000, np.int64).astype(np.uint64)
    counts = rng.integers(1, 1000, 20_000)
    own = ids[:15_000] % np.uint64(3)
    segments = [(s, *count_filter.build_segment(ids[:15_000][own == s], counts[:15_000][own == s])) for s in range(3)]
    found = np.zeros(20_000, np.int64)
    for piece in (segments[:1], segments[1:]):
        count_filter.FilterPiece(3, piece).read_levels(ids, found)
    want = np.array([int(c).bit_length() for c in counts])
    assert (found[:15_000] >= want[:15_000]).all()
    assert (found[:15_000] > want[:15_000]).mean() < 0.1 and (found[15_000:] > 0).mean() < 0.1


@pytest.mark.parametrize("common_share", [language_model.COMMON_SHARE, 0.1, 2])
def test_scores_equal_exact_counts(spark, monkeypatch, common_share):
    monkeypatch.setattr(language_model, "COMMON_SHARE", common_share)
    monkeypatch.setattr(count_filter, "PIECE_BYTES", 20)
    learnt, judged = _texts(60, 1), _texts(30, 2)
    train = spark.createDataFrame([(t,) for t in learnt], "text string").repartition(3)
    docs = spark.createDataFrame(list(enumerate(judged)), "doc_id int, text string").repartition(3)
    model = language_model.train(train)
    got = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}

    words = Counter(w for t in learnt for w in _tokens(t))
    pairs = Counter(p for t in learnt for p in zip(["\n", *_tokens(t)], _tokens(t)))
    n, v = sum(words.values()), len(words)
    common = {w: c for w, c in words.items() if c >= common_share * n}
    rare = (n + v + 1 - sum(c + 1 for c in common.values())) / (v + 1 - len(common)) / (n + v + 1)

    def typical(count: int) -> float:
        return float(count_filter.typical_count(np.array([count.bit_length()]))[0])

    def score(text):
        total = 0.0
        for before, word in zip(["\n", *_tokens(text)], _tokens(text)):
            history = common.get(before) or typical(words[before])
            own = (common[word] + 1) / (n + v + 1) if word in common else rare
            seen = min(typical(pairs[before, word]), history)
            total += math.log10((seen + language_model.PRIOR * own) / (history + language_model.PRIOR))
        return total

    assert (model.n_tokens, model.n_words, len(got)) == (n, v, len(judged))
    exact = 0
    for i, text in enumerate(judged):
        tokens = _tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(w in words for w in tokens))
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in tokens))
        # The filter takes one pair in 16 for one of the next level.
        assert abs(got[i].score - score(text)) < 0.05 * len(tokens)
        exact += got[i].score == pytest.approx(score(text))
    assert exact >= 0.3 * len(judged)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    model = language_model.train(none)
    assert language_model.score_texts(none, model).count() == 0
    one = language_model.score_texts(spark.createDataFrame([(None, "a b")], "doc_id bigint, text string"), model).first()
    assert (one.doc_id, one.n_tokens, one.n_known, one.base_score) == (None, 3, 0, 0.0)
