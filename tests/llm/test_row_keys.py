"""De-duplication where ids repeat or are missing: one row of each text stays, and no other text goes."""

from __future__ import annotations

from collections import Counter

import pytest

from contrail.llm import exact_dedup, groups, simhash

FAR = ["the river rose over the old bridge before dawn", "nobody counted the sheep on the northern hill again",
       "a new dam was blamed for the dry spring wells"]
A, B, C = FAR


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicate_texts, simhash.drop_near_duplicates])
@pytest.mark.parametrize("rows, left", [
    ([(3, A), (7, A), (7, B)], [(3, A), (7, B)]),
    ([(None, A), (None, A), (2, A), (None, B), (None, C), (None, C)], [(2, A), (None, B), (None, C)]),
    ([(5, A), (5, A), (5, B), (5, C), (4, C)], [(5, A), (5, B), (4, C)]),
])
def test_one_row_of_each_text_stays(spark, drop, rows, left):
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert Counter(map(tuple, drop(frame).collect())) == Counter(left)


def test_exactly_one_row_per_text_is_kept(spark):
    rows = [(None, A), (None, A), (2, A), (2, A), (None, B), (None, B), (9, None), (8, "")]
    got = exact_dedup.duplicate_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.kept in (True, False) for r in got)
    assert Counter((r.doc_id, r.group_size) for r in got if r.kept) == Counter([(2, 4), (None, 2), (8, 2)])


def test_common_keys_join_like_others(spark, monkeypatch):
    monkeypatch.setattr(groups, "COMMON_SHARE", 0.4)
    rows = spark.createDataFrame([("a", i) for i in range(6)] + [("b", 6), ("c", 7), (None, 8)], "k string, v int")
    found = spark.createDataFrame([("a", 6, "x"), ("b", 1, "y")], "k string, n int, w string")
    got = {r.v: r.w for r in groups.join_spread(rows, found, "k", "n").collect()}
    assert got == dict.fromkeys(range(6), "x") | {6: "y", 7: None, 8: None}
