"""The audit of filter orders against removing documents one filter at a time."""

from __future__ import annotations

import random
import re
from itertools import permutations

from contrail.llm import filter_audit


def _failures(rows: list[tuple]) -> list[set[str]]:
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in rows)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": earlier}
        found.append({k for k, v in failed.items() if v})
    return found


def _audit(rows: list[tuple], labels: dict[int, tuple[int, int]]) -> list[tuple]:
    failures, out = _failures(rows), []
    for part in {r[2] or "" for r in rows}:
        mine = [(labels.get(r[0], (0, 0)), f) for r, f in zip(rows, failures, strict=True) if (r[2] or "") == part]
        removed_in = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(label, f) for label, f in left if name in f]
                left = [(label, f) for label, f in left if name not in f]
                removed_in[name] += len(gone)
                steps.append((part, "".join(order), step, name, len(left), len(gone),
                              sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                              sum(label[0] == 1 for label, _ in gone), sum(label[1] == 1 for label, _ in gone)))
        out += [(*s[:3], *s[4:], removed_in[s[3]]) for s in steps]
    return sorted(out)


def test_every_order_equals_removing_documents_in_turn(spark):
    rng = random.Random(3)
    texts = [None, "", "word " * 120, "SHOUTED words", " ".join(map(str, range(150)))]
    for _ in range(40):
        words = [str(rng.randint(0, rng.choice([60, 4000]))) for _ in range(rng.choice([5, 99, 100, 130]))]
        texts.append(" ".join(words + rng.choice([[], ["$"], ["ABCDEFGH" * 12]])))
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts + texts[:20])]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    got = sorted(map(tuple, filter_audit.audit_filters(docs, marks).collect()))
    assert got == _audit(rows, labels)


def test_rows_without_ids_and_empty_tables(spark):
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = [(None, "same", "en"), (4, "same", "en"), (None, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    first = {r.part: r for r in filter_audit.audit_filters(docs, marks).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert (first["en"].kept, first["en"].removed, first[""].kept) == (1, 1, 1)
    assert filter_audit.audit_filters(docs.where("doc_id < 0"), marks).count() == 0
