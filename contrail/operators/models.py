"""Tree classifiers with Spark ML: pipelines, tuning, scoring and importances.

Categorical inputs are coded by frequency with ``StringIndexer`` (NULL and
unseen values share one extra code) and assembled with the numeric inputs into
one vector; the assembler carries the category counts as metadata, so the trees
split categorical inputs as categories.  The indexers are fitted once per
table and reused, so tuning repeats only the classifier fits.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from operator import add
from threading import Lock

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.evaluation import areas_under_roc
from contrail.operators.joins import saved
from contrail.workspace import checkpoint_root, remove_folder

FEATURES = "features"
LABEL_COL = "label"


def label_column(label: str, positive: str) -> Column:
    """1.0 where ``label`` equals the positive class, else 0.0 (NULL stays NULL)."""
    return (F.col(label) == F.lit(positive)).cast("double")


def fit_indexer(df: DataFrame, categorical: Sequence[str]) -> PipelineModel:
    """Frequency codes for ``categorical`` (``<name>_IDX``), fitted on ``df``."""
    indexer = StringIndexer(inputCols=list(categorical),
                            outputCols=[f"{c}_IDX" for c in categorical],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    return Pipeline(stages=[indexer]).fit(df)


def largest_category_count(indexer: PipelineModel) -> int:
    """Codes of the most varied categorical input, the extra code included."""
    return max((len(labels) + 1 for labels in indexer.stages[0].labelsArray), default=2)


def index_label(df: DataFrame, label: str, positive: str | None = None,
                out: str = LABEL_COL) -> DataFrame:
    """Add ``out``, the label as a class index.

    With ``positive`` the positive class is 1.0 and every other known value 0.0.
    Without it the values are ranked by frequency like the categorical inputs,
    so the commonest class is 0.0; that only makes delays the positive class
    while they are the minority, hence pipelines here always pass ``positive``.
    """
    if positive is not None:
        return df.withColumn(out, label_column(label, positive))
    model = StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc",
                          handleInvalid="skip").fit(df)
    return model.transform(df)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = FEATURES) -> DataFrame:
    """Pack the input columns, in order, into one vector column ``out``.

    A NULL input gives NaN in the vector rather than failing the job.
    """
    return VectorAssembler(inputCols=list(cols), outputCol=out,
                           handleInvalid="keep").transform(df)


def prepare(df: DataFrame, indexer: PipelineModel, categorical: Sequence[str],
            numeric: Sequence[str], label: str, positive: str) -> DataFrame:
    """Index, assemble ``features`` (categoricals first) and add the 0/1 ``label``."""
    features = assemble_features(indexer.transform(df),
                                 [f"{c}_IDX" for c in categorical] + list(numeric))
    return index_label(features, label, positive)


def decision_tree(max_depth: int = 10, max_bins: int = 32, seed: int = 42, **params):
    """A decision tree over ``features``/``label``; ``max_bins`` must cover every category."""
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL_COL, maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed, **params)


def random_forest(max_bins: int = 800, seed: int = 42, **params):
    """A random forest over ``features``/``label`` (Spark's defaults for the rest)."""
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL_COL, maxBins=max_bins,
                                  seed=seed, **params)


def fit_forest_pipeline(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str,
                        positive: str, fills: Mapping[str, float | None] | None = None, max_bins: int = 800,
                        seed: int = 42) -> PipelineModel:
    """Fill values, category codes and a random forest as one model for rows as they come.

    ``fills`` replaces missing numbers.  Categories unseen in ``train`` get the code of NULL.
    The model can be stored and read back whole (``model.save``, ``PipelineModel.load``).
    """
    def filled(c: str) -> str:
        value = (fills or {}).get(c)
        return f"coalesce(CAST(`{c}` AS DOUBLE), {'NULL' if value is None else f'{float(value)!r}D'}) AS `{c}_FILLED`"

    fill = SQLTransformer(statement=f"SELECT *, {', '.join(map(filled, numeric))} FROM __THIS__")
    indexer = fit_indexer(train, categorical)
    assembler = VectorAssembler(inputCols=[f"{c}_IDX" for c in categorical] + [f"{c}_FILLED" for c in numeric],
                                outputCol=FEATURES, handleInvalid="keep")
    inputs = PipelineModel([fill, *indexer.stages, assembler])
    # Named classes, so that rows of one class alone still give a model of two.
    classes = {"ml_attr": {"type": "nominal", "name": LABEL_COL, "vals": ["0", "1"]}}
    rows = saved(inputs.transform(train).select(FEATURES, label_column(label, positive).alias(LABEL_COL, metadata=classes)))
    forest = random_forest(max_bins=max(max_bins, largest_category_count(indexer)), seed=seed).fit(rows)
    return PipelineModel([*inputs.stages, forest])


def predict(model, df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """``keep`` columns, PROBABILITY of class 1 and PREDICTION (> 0.5)."""
    p = vector_to_array("probability")[1]
    return model.transform(df).select(
        *keep, p.alias("PROBABILITY"), F.when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("PREDICTION"))


def gradient_boosted_trees(max_iter: int = 50, max_depth: int = 10, max_bins: int = 800,
                           seed: int = 42, **params):
    """Boosted trees with logistic loss over ``features``/``label``."""
    return GBTClassifier(featuresCol=FEATURES, labelCol=LABEL_COL, lossType="logistic",
                         maxIter=max_iter, maxDepth=max_depth, maxBins=max_bins, seed=seed,
                         **params)


def auc_evaluator() -> BinaryClassificationEvaluator:
    """Area under ROC ranked by the positive-class probability, without down-sampling."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=LABEL_COL,
                                         metricName="areaUnderROC", numBins=0)


def tune(train: DataFrame, classifier, grid: Mapping[str, Sequence], folds: int = 3,
         seed: int = 42, parallelism: int = 3, min_bins: int = 2) -> CrossValidatorModel:
    """Cross-validated grid search; the best point is refitted on all of ``train``.

    ``grid`` maps a classifier parameter name to its values.  A ``maxBins`` value
    below ``min_bins`` (the largest category count) is raised to it, since the
    trees need a bin per category.
    """
    builder = ParamGridBuilder()
    for name, values in grid.items():
        if name == "maxBins":
            values = [max(int(v), min_bins) for v in values]
        builder = builder.addGrid(classifier.getParam(name), list(values))
    cv = CrossValidator(estimator=classifier, estimatorParamMaps=builder.build(),
                        evaluator=auc_evaluator(), numFolds=folds, seed=seed,
                        parallelism=parallelism)
    return cv.fit(train)


def _nodes(model) -> pd.DataFrame:
    """The nodes of a forest's trees, tree by tree, each tree from its root with left branches first."""
    spark = SparkSession.active()
    path = f"{checkpoint_root(spark)}/contrail/forest-{uuid.uuid4().hex}"
    model.save(path)
    try:
        return (spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
                .select("treeID", "id", "leftChild", "rightChild", "prediction",
                        # A tree that drew no row has no share.
                        F.coalesce(F.try_divide(F.col("impurityStats")[1], F.aggregate("impurityStats", F.lit(0.0), add)),
                                   F.lit(0.0)).alias("share"))
                .orderBy("treeID", "id").toPandas())
    finally:
        remove_folder(spark, path)


def leaf_shares(nodes: pd.DataFrame, depths: Sequence[int]) -> np.ndarray:
    """Per depth and leaf, the class 1 share that the leaf's rows get from trees cut at that depth.

    A fit merges branches that predict the same class, which makes coarser leaves in
    shallow trees, so the same is done after the cut.
    """
    first = np.arange(len(nodes)) - nodes["id"].to_numpy()
    leaf = nodes["leftChild"].to_numpy() < 0
    left, right = first + nodes["leftChild"].to_numpy(), first + nodes["rightChild"].to_numpy()
    predicted, share = nodes["prediction"].to_numpy(), nodes["share"].to_numpy()
    levels, level = [], np.unique(first)
    while len(level := level[~leaf[level]]):
        levels.append(level)
        level = np.concatenate([left[level], right[level]])
    found = []
    for depth in depths:
        ends = leaf.copy()  # nodes that are a leaf of the cut tree, or lie below one
        for k, i in reversed(list(enumerate(levels))):
            a, b = left[i], right[i]
            ends[i] = (k >= depth) | (ends[a] & ends[b] & (predicted[a] == predicted[b]))
        stop = np.arange(len(nodes))
        for i in levels:
            for child in (left[i], right[i]):
                stop[child] = np.where(ends[stop[i]], stop[i], child)
        found.append(share[stop[leaf]])
    return np.stack(found)


def scores_by_tree_count(model, df: DataFrame, counts: Sequence[int], depths: Sequence[int] = ()) -> DataFrame:
    """``label`` and, per count ``n``, the class 1 probability by the forest's first ``n`` trees (``P<n>``).

    With ``depths`` there is one such column per depth ``d`` and count, by the trees cut
    at that depth (``P<d>_<n>``).
    """
    nodes = _nodes(model)
    shares = leaf_shares(nodes, depths or [model.getMaxDepth()])
    leaves = nodes["treeID"][nodes["leftChild"] < 0].value_counts().sort_index().to_numpy()
    first, sizes = np.cumsum(leaves) - leaves, np.array(counts)
    names = [f"P{d}_{n}" for d in depths for n in counts] or [f"P{n}" for n in counts]

    @F.pandas_udf("array<double>")
    def scores(reached: pd.Series) -> pd.Series:
        places = np.stack(reached.to_list()).astype(np.int64) + first
        return pd.Series(list(np.hstack([np.cumsum(s[places], axis=1)[:, sizes - 1] / sizes for s in shares])))

    walked = model.copy({model.leafCol: "_leaves", model.predictionCol: "", model.rawPredictionCol: "",
                         model.probabilityCol: ""}).transform(df)
    return (walked.select(LABEL_COL, scores(vector_to_array("_leaves")).alias("_scores"))
            .select(LABEL_COL, *[F.col("_scores")[i].alias(name) for i, name in enumerate(names)]))


def tune_forest(train: DataFrame, forest: RandomForestClassifier, depths: Sequence[int], counts: Sequence[int],
                folds: int = 3, seed: int = 42, parallelism: int = 3) -> CrossValidatorModel:
    """Cross-validated search over ``maxDepth`` times ``numTrees``; the best point is refitted on all of ``train``.

    The trees of a forest grow independently of one another and level by level.  So the
    first ``n`` trees of a forest are a forest of ``n`` trees, and trees cut at a depth
    are those of a fit to that depth.  One fit per fold, with the most and deepest trees,
    therefore serves the whole grid.  ``train`` must be a stored table, since its folds
    are drawn anew for each fit.
    """
    # Each row's place in its trees is kept between levels, not searched from the root again.
    forest = forest.copy({forest.cacheNodeIds: True, forest.checkpointInterval: -1})
    largest = forest.copy({forest.maxDepth: max(depths), forest.numTrees: max(counts)})
    drawn = train.withColumn("_fold", F.floor(F.rand(seed) * folds))
    grid = list(product(depths, counts))

    # A growing forest uses all cores and keeps a place in every tree per row, so forests grow one
    # at a time; the folds of finished ones are scored meanwhile.
    growing = Lock()

    def areas(fold: int) -> list[float]:
        with growing:
            model = largest.fit(drawn.where(F.col("_fold") != fold))
        scores = scores_by_tree_count(model, drawn.where(F.col("_fold") == fold), counts, depths)
        return areas_under_roc(scores, LABEL_COL, [f"P{d}_{n}" for d, n in grid])

    with ThreadPoolExecutor(parallelism) as pool:
        per_fold = list(pool.map(areas, range(folds)))
    metrics = [sum(values) / folds for values in zip(*per_fold)]
    depth, count = max(zip(metrics, grid), key=lambda m: m[0])[1]
    best = forest.copy({forest.maxDepth: depth, forest.numTrees: count}).fit(train)
    return CrossValidatorModel(best, metrics)


def tuning_report(cv_model: CrossValidatorModel, grid: Mapping[str, Sequence]) -> list[tuple]:
    """One tuple per grid point, in grid order: the grid values, metric and is-best flag.

    Values are reported as given in ``grid`` (before any ``maxBins`` raise).
    """
    names = list(grid)
    points = list(product(*[grid[n] for n in names]))
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    return [(*point, float(metrics[i]), i == best) for i, point in enumerate(points)]


def score_table(model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, LABEL (int), PROBABILITY of class 1 and PREDICTION (> 0.5)."""
    return predict(model, df, [*keep, F.col(LABEL_COL).cast("int").alias("LABEL")])


def feature_importance(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of a fitted tree ensemble (importances sum to 1)."""
    values = model.featureImportances.toArray()
    return [(n, float(values[i])) for i, n in enumerate(names)]


IMPORTANCE_SCHEMA = T.StructType([T.StructField("FEATURE", T.StringType(), False),
                                  T.StructField("IMPORTANCE", T.DoubleType(), False)])
