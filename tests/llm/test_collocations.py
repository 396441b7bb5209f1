"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from contrail.llm import collocations


def _expected(rows: list[tuple], least: int, reported: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates, kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}, []
        for phrase, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(phrase)
                      and any(q[i:i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1))]
            if not any(100 * b >= 80 * a for b in longer):
                score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]],
                                             found[phrase[k:]]) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(5)
    words = ["New", "york", "City", "hall", "é", "ü\x1c", "日本", "the", "of", "a", "-"]
    rows = [(None, "en"), ("", None), ("...", "en"), ("one", None), ("New york City hall " * 500, "en")]
    for _ in range(150):
        text = "".join(rng.choice(["New york city ", "the hall of ", *(w + " " for w in words)]) + rng.choice(["", "", "", ", ", "\n", "\t"])
                       for _ in range(rng.randint(0, 40)))
        rows.append((text, rng.choice(["en", "en", "fr", None])))
    frame = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    for least, reported in ((5, 1000), (2, 7)):
        got = sorted(map(tuple, collocations.collocations(frame, least=least, reported=reported).collect()))
        assert got == _expected(rows, least, reported)
    assert collocations.collocations(frame.where("lang = 'none'")).count() == 0


def test_trie_bursts_and_hands_over_whole_subtrees(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 10)
    rng, trie, want = np.random.default_rng(1), collocations.BurstTrie(), Counter()
    taken: Counter = Counter()
    for _ in range(30):
        pairs = np.unique(rng.integers(0, [6, 40], (50, 2)).astype(np.uint64) << np.uint64(58), axis=0)
        counts = rng.integers(1, 9, len(pairs))
        trie.add(pairs[:, 0], pairs[:, 1], counts)
        want.update(dict(zip(map(tuple, pairs.tolist()), counts.tolist(), strict=True)))
        if trie.size > 100:
            for first, rest, n in zip(*map(np.ndarray.tolist, trie.take(50)), strict=True):
                taken[first, rest] += n
            assert trie.size <= 50
    for first, rest, n in zip(*map(np.ndarray.tolist, trie.take()), strict=True):
        taken[first, rest] += n
    assert taken == want and trie.size == 0


def test_trie_holds_phrases_as_arrays():
    rng, trie = np.random.default_rng(2), collocations.BurstTrie()
    tracemalloc.start()
    for _ in range(10):
        firsts, rests = rng.integers(0, 2**63, (2, 20_000)).astype(np.uint64)
        trie.add(firsts, rests, np.ones(20_000, np.int64))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert trie.size == 200_000
    assert held < 60 * trie.size  # three numbers of 8 bytes each, and little else
