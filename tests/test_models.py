"""Model-side invariants on the smallest test tables (models are not compared exactly)."""

from __future__ import annotations

import math
import threading

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators import models
from contrail.operators.models import fit_indexer
from contrail.plans.modeling import CATEGORICAL, NUMERIC

from .conftest import folder

SMALL = folder("sf0.001")


def test_split_is_complete_disjoint_and_near_80_20(spark):
    model = jobs.model_table(spark, SMALL)
    split = jobs.split_model_table(spark, SMALL)
    assert split.count() == model.count()
    assert split.where("SPLIT = 'test'").count() == model.where("YEAR = '2019'").count()
    assert split.where("(SPLIT = 'test') != (YEAR = '2019')").count() == 0
    rest = split.where("SPLIT != 'test'")
    n = rest.count()
    share = rest.where("SPLIT = 'validation'").count() / n
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n)


def test_codes_match_string_indexer(spark):
    model = jobs.model_table(spark, SMALL)
    codes = jobs.index_categories(spark, SMALL)
    labels = fit_indexer(model, CATEGORICAL).stages[0].labelsArray
    for col, lab in zip(CATEGORICAL, labels):
        rows = codes.where(F.col("COLUMN_NAME") == col).collect()
        ranked = [r.VALUE for r in sorted(rows, key=lambda r: r.CODE) if r.VALUE is not None]
        assert ranked == list(lab), col
        extra = [r for r in rows if r.VALUE is None]
        assert len(extra) == 1 and extra[0].CODE == len(lab)


def test_standardized_columns_and_components(spark):
    z = jobs.standardize_measures(spark, SMALL)
    zcols = [f"Z_{c}" for c in NUMERIC]
    stats = z.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(zcols)],
                  *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(zcols)]).first()
    live = 0
    for i in range(len(zcols)):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == 0 or abs(stats[f"s{i}"] - 1) < 1e-9
        live += stats[f"s{i}"] > 0
    shares = jobs.explained_variance(spark, SMALL).orderBy("COMPONENT").collect()
    assert len(shares) == len(NUMERIC) and all(r.SHARE >= -1e-12 for r in shares)
    assert abs(shares[-1].CUMULATIVE - 1) < 1e-9
    pcs = jobs.pca_projection(spark, SMALL)
    var = pcs.select(*[F.var_samp(F.col("PC")[k]).alias(f"v{k}") for k in range(3)]).first()
    for k in range(3):
        assert math.isclose(var[f"v{k}"], shares[k].SHARE * live, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("name", ["decision_tree", "random_forest", "gradient_boosted_trees",
                                  "score_flights"])
def test_scores_are_probabilities_of_every_test_row(spark, name):
    scored = getattr(jobs, name)(spark, SMALL)
    tests = jobs.model_table(spark, SMALL).where("YEAR = '2019'").count()
    rows = scored.collect()
    assert len(rows) == tests
    assert all(0.0 <= r.PROBABILITY <= 1.0 for r in rows)
    assert all(r.PREDICTION == (1 if r.PROBABILITY > 0.5 else 0) for r in rows)


@pytest.mark.parametrize("name,points", [("tune_decision_tree", 15), ("tune_random_forest", 9)])
def test_grid_reports_one_best_point(spark, name, points):
    rows = getattr(jobs, name)(spark, SMALL).collect()
    assert len(rows) == points
    best = [r for r in rows if r.IS_BEST]
    assert len(best) == 1 and best[0].METRIC == max(r.METRIC for r in rows)
    assert all(0 <= r.METRIC <= 1 for r in rows)


def test_importances_sum_to_one(spark):
    rows = jobs.feature_importance(spark, SMALL).collect()
    assert len(rows) == 12 and sorted(r.RANK for r in rows) == list(range(1, 13))
    assert abs(sum(r.IMPORTANCE for r in rows) - 1) < 1e-9
    assert all(r.IMPORTANCE >= 0 for r in rows)


def test_train_and_evaluate_counts_follow_the_data(spark):
    rows = {r.MODEL: r for r in jobs.train_and_evaluate(spark, SMALL).collect()}
    assert set(rows) == {"decision_tree", "random_forest", "boosted_trees"}
    test = jobs.model_table(spark, SMALL).where("YEAR = '2019'")
    positives = test.where("DEP_DEL15 = '1.0'").count()
    for r in rows.values():
        assert r.TP + r.TN + r.FP + r.FN == r.TOTAL == test.count()
        assert r.TP + r.FN == positives


def test_one_forest_serves_every_tree_count(spark, monkeypatch):
    rows = spark.range(0, 2000, 1, 2).select((F.rand(1) * 9).alias("a"), (F.rand(2) * 9).alias("b"), F.rand(3).alias("c"))
    rows = models.assemble_features(rows, ["a", "b"]).select("features", (F.col("a") > F.col("c") * 9).cast("double").alias("label"))
    train, forest = models.saved(rows), models.random_forest(max_bins=32)
    searched = models.tune(train, forest, {"maxDepth": [2, 4], "numTrees": [3, 6]}).avgMetrics
    fits, fit = [], models.RandomForestClassifier.fit
    monkeypatch.setattr(models.RandomForestClassifier, "fit", lambda *a: fits.append(1) or fit(*a))
    tuned = models.tune_forest(train, forest, [2, 4], [3, 6])
    assert len(fits) == 3 + 1  # one per fold, and the best point on all rows
    assert tuned.avgMetrics[1::2] == pytest.approx(searched[1::2])  # the same forests
    assert all(0.5 < m < 1 for m in tuned.avgMetrics)
    n = len(tuned.bestModel.trees)
    ours = models.scores_by_tree_count(tuned.bestModel, train, [n]).collect()
    theirs = models.predict(tuned.bestModel, train, ["label"]).collect()
    assert [r[f"P{n}"] for r in ours] == pytest.approx([r.PROBABILITY for r in theirs])


def test_forests_of_a_search_grow_one_at_a_time(spark, monkeypatch):
    rows = spark.range(0, 900, 1, 2).select((F.rand(1) * 9).alias("a"), F.round(F.rand(2)).alias("label"))
    train = models.saved(models.assemble_features(rows, ["a"]).select("features", "label"))
    growing, most, fit = [], [], models.RandomForestClassifier.fit

    def watched(*args):
        growing.append(threading.get_ident())
        most.append(len(growing))
        try:
            return fit(*args)
        finally:
            growing.pop()
    monkeypatch.setattr(models.RandomForestClassifier, "fit", watched)
    models.tune_forest(train, models.random_forest(max_bins=32), [2], [3])
    assert most == [1] * 4


def test_trees_cut_at_a_depth_are_those_of_a_shallow_fit(spark):
    names = list("abcdef")
    rows = spark.range(0, 3000, 1, 2).select(*[(F.rand(i) * 9).alias(c) for i, c in enumerate(names)], F.rand(9).alias("p"))
    late = (F.col("a") * F.col("b") > F.col("p") * 90).cast("double").alias("label")  # the rarer class
    train = models.saved(models.assemble_features(rows, names).select("features", late))
    deep, *shallow = (models.random_forest(max_bins=32, numTrees=5, maxDepth=d).fit(train) for d in (6, 1, 3))
    cut = models.scores_by_tree_count(deep, train, [2, 5], [1, 3, 6]).collect()
    for depth, model in [(1, shallow[0]), (3, shallow[1]), (6, deep)]:
        fitted = [r.PROBABILITY for r in models.predict(model, train, ["label"]).collect()]
        assert [r[f"P{depth}_5"] for r in cut] == pytest.approx(fitted)
    assert len({r.P3_5 for r in cut}) > 1


def test_trees_that_drew_no_row_give_no_share(spark):
    rows = spark.range(2).select(F.col("id").cast("double").alias("a"), F.col("id").cast("double").alias("label"))
    train = models.saved(models.assemble_features(rows, ["a"]).select("features", "label"))
    forest = models.random_forest(max_bins=32, numTrees=40).fit(train)
    assert all(0 <= r.P40 <= 1 for r in models.scores_by_tree_count(forest, train, [40]).collect())
