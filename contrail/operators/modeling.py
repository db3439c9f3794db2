"""Disruption models: training rows, repeatable sampling, trees, forests and reports.

Sampling never depends on partitioning: every row carries a stable key and
each decision hashes (seed, purpose, key). Exact per-class quotas (class
balancing, stratified splits) count rows per hash bucket and rank only inside
the one boundary bucket of each class, so no class is ordered in one task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import uniform_hash

LABELS = ("cancelled", "weather_cancelled", "weather_delayed")

NUMERIC_FEATURES = ("temperature_2m", "wind_speed_10m", "CRSDepTime", "DayofMonth", "Distance",
                    "Month", "Year", "CRSArrTime", "CRSElapsedTime", "precipitation", "rain",
                    "snowfall")

# Base features: weather at departure and the schedule.
BASE = ("temperature_2m", "wind_speed_10m", "CRSDepTime", "DayofMonth", "Distance", "Month", "Year")
# Base plus arrival time, scheduled duration, precipitation and rain.
F11 = BASE + ("CRSArrTime", "CRSElapsedTime", "precipitation", "rain")

ROW_KEY = "_row_id"
BUCKETS = 1 << 12
ROWS_PER_BUCKET = 1_000_000
MAX_TREE_DEPTH = 30


def training_set(flight_weather: DataFrame) -> DataFrame:
    """Flights after 2008 with a weather match: double features, carrier and three int labels."""
    fw = flight_weather.filter((F.col("Year") > 2008) & F.col("wlatitude_deg").isNotNull()
                               & F.col("wlongitude_deg").isNotNull())
    labels = {
        "cancelled": F.coalesce(F.col("Cancelled") == 1, F.lit(False)),
        "weather_cancelled": F.coalesce(F.col("CancellationCode") == "B", F.lit(False)),
        "weather_delayed": F.coalesce(F.col("WeatherDelay") > 15, F.lit(False)),
    }
    extras = [c for c in fw.columns if c.startswith("_")]
    out = fw.select("UniqueCarrier", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
                    *[v.cast("int").alias(k) for k, v in labels.items()], *extras)
    return out.na.drop(how="any", subset=["UniqueCarrier", *NUMERIC_FEATURES])


def carrier_indicators(rows: DataFrame) -> DataFrame:
    """Carriers in binary order with their indicator column name; the first gets none."""
    counts = rows.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("flights"))
    first = F.row_number().over(Window.orderBy("UniqueCarrier")) == 1
    return counts.select("UniqueCarrier",
                         F.when(first, None).otherwise(F.concat(F.lit("Carrier_"), "UniqueCarrier"))
                         .alias("indicator"), "flights")


def add_indicators(rows: DataFrame, carriers: list[str]) -> tuple[DataFrame, list[str]]:
    """One 0/1 column per carrier in ``carriers`` (the dropped first carrier is excluded)."""
    cols = {f"Carrier_{c}": (F.col("UniqueCarrier") == c).cast("double") for c in carriers}
    return rows.withColumns(cols), list(cols)


def _u(seed: int, purpose: str, key: str = ROW_KEY) -> F.Column:
    return uniform_hash(seed, F.lit(purpose), F.col(key))


def _bucket_count(largest_class: int) -> int:
    """Hash buckets so that a boundary bucket holds about ``ROWS_PER_BUCKET`` rows or fewer."""
    b = BUCKETS
    while largest_class / b > ROWS_PER_BUCKET:
        b *= 2
    return b


def _take_first(rows: DataFrame, label: str, quota, seed: int, purpose: str,
                key: str = ROW_KEY) -> DataFrame:
    """Adds ``_take``: true for the first ``quota(n_c)`` rows of every class in hash order.

    Rows are ordered by a hash of (seed, purpose, key). Counting rows per
    (class, hash bucket) finds, per class, the bucket where the quota is
    reached; earlier buckets are taken whole and only that boundary bucket is
    ranked, so no class is ever ordered inside a single task.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).agg(F.count(F.lit(1))).collect()}
    buckets = _bucket_count(max(sizes.values(), default=0))
    tagged = rows.withColumn("_u", _u(seed, purpose, key)) \
        .withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    quotas = {c: int(quota(n, sizes)) for c, n in sizes.items()}
    spark = rows.sparkSession
    q = spark.createDataFrame([(c, v) for c, v in quotas.items()],
                              f"{label} {dict(rows.dtypes)[label]}, _q bigint")
    cum = counts.withColumn("_cum", F.sum("_n").over(Window.partitionBy(label).orderBy("_b")))
    bounds = (cum.join(F.broadcast(q), label).filter((F.col("_cum") >= F.col("_q")) & (F.col("_q") > 0))
              .groupBy(label).agg(F.min(F.struct("_b", "_cum", "_n", "_q")).alias("s"))
              .select(label, F.col("s._b").alias("_bb"),
                      (F.col("s._q") - (F.col("s._cum") - F.col("s._n"))).alias("_need")))
    joined = tagged.join(F.broadcast(bounds), label, "left") \
        .withColumn("_bb", F.coalesce("_bb", F.lit(-1)))
    rest = joined.filter(F.col("_b") != F.col("_bb")).withColumn("_take", F.col("_b") < F.col("_bb"))
    edge = joined.filter(F.col("_b") == F.col("_bb"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_u", key))
    edge = edge.withColumn("_take", rank <= F.col("_need"))
    return rest.unionByName(edge).select(*rows.columns, "_take")


def split_train_test(rows: DataFrame, test_fraction: float = 0.3, seed: int = 42,
                     stratify_by: str | None = None, key: str = ROW_KEY) -> DataFrame:
    """Adds ``split``: 'test' or 'train', repeatable, disjoint and complete.

    Overall, each row goes to test independently with probability
    ``test_fraction`` (from its hash). Stratified, every class sends exactly
    round(fraction * class size) of its rows, in hash order, to test.
    """
    if stratify_by is None:
        return rows.withColumn("split", F.when(_u(seed, "split", key) < test_fraction, "test")
                               .otherwise("train"))
    tagged = _take_first(rows, stratify_by, lambda n, sizes: round(test_fraction * n), seed,
                         "split", key)
    return tagged.withColumn("split", F.when(F.col("_take"), "test").otherwise("train")).drop("_take")


def undersample(rows: DataFrame, label: str, seed: int = 42, key: str = ROW_KEY) -> DataFrame:
    """Exactly m rows of every class, m being the smallest class's size, without replacement."""
    tagged = _take_first(rows, label, lambda n, sizes: min(sizes.values()), seed,
                         "undersample", key)
    return tagged.filter(F.col("_take")).drop("_take")


def class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (k * rows_c) for every present label value."""
    counts = rows.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    # One row per label value: the windows run over a handful of rows.
    return counts.select("label", "rows", (n / (k * F.col("rows"))).alias("weight"))


@dataclass(frozen=True)
class Recipe:
    """How one disruption model is sampled, trained and evaluated."""
    label: str
    features: tuple[str, ...]
    sampling: tuple[str, ...]          # steps in order: 'undersample', 'split', 'undersample_train'
    test_fraction: float = 0.3
    stratified: bool = False
    model: str = "tree"                # 'tree' or 'forest'
    max_depth: int = MAX_TREE_DEPTH
    min_leaf: int = 1
    balanced: bool = False
    trees: int = 0
    only_cancelled: bool = False
    carriers: bool = False
    seed: int = 42


RECIPES = {
    "cancel_tree_balanced": Recipe("cancelled", F11, ("undersample", "split"), max_depth=4, min_leaf=5),
    "weather_cancel_tree_among_cancelled": Recipe(
        "weather_cancelled", F11, ("split", "undersample_train"), max_depth=4, min_leaf=5,
        only_cancelled=True),
    "cancel_tree_carriers": Recipe("cancelled", F11 + ("snowfall",), ("split",), carriers=True),
    "cancel_tree_depth10": Recipe("cancelled", F11, ("split",), max_depth=10),
    "weather_cancel_tree_balanced": Recipe(
        "weather_cancelled", BASE + ("CRSArrTime", "precipitation", "rain", "snowfall"),
        ("split", "undersample_train"), test_fraction=0.2, stratified=True, max_depth=5,
        balanced=True),
    "weather_delay_tree": Recipe("weather_delayed", BASE + ("precipitation",), ("split",),
                                 max_depth=10),
    "cancel_tree_balanced_depth10": Recipe("cancelled", F11, ("undersample", "split"), max_depth=10),
    "weather_delay_forest": Recipe("weather_delayed", BASE + ("precipitation",), ("split",),
                                   test_fraction=0.2, stratified=True, model="forest", trees=50,
                                   balanced=True, max_depth=MAX_TREE_DEPTH),
    "weather_cancel_forest": Recipe("weather_cancelled", BASE + ("CRSArrTime", "CRSElapsedTime"),
                                    ("split",), test_fraction=0.2, stratified=True, model="forest",
                                    trees=100, balanced=True, max_depth=MAX_TREE_DEPTH),
}


def prepare(rows: DataFrame, recipe: Recipe) -> tuple[DataFrame, DataFrame, list[str]]:
    """Train and test rows for ``recipe`` and its feature column names."""
    if recipe.only_cancelled:
        rows = rows.filter(F.col("cancelled") == 1)
    features = list(recipe.features)
    if recipe.carriers:
        carriers = [r.UniqueCarrier for r in carrier_indicators(rows)
                    .filter(F.col("indicator").isNotNull()).select("UniqueCarrier").collect()]
        rows, extra = add_indicators(rows, carriers)
        features += extra
    train = test = None
    for step in recipe.sampling:
        if step == "undersample":
            rows = undersample(rows, recipe.label, recipe.seed)
        elif step == "split":
            rows = split_train_test(rows, recipe.test_fraction, recipe.seed,
                                    recipe.label if recipe.stratified else None)
            train = rows.filter(F.col("split") == "train").drop("split")
            test = rows.filter(F.col("split") == "test").drop("split")
        elif step == "undersample_train":
            train = undersample(train, recipe.label, recipe.seed)
    return train, test, features


def estimator(recipe: Recipe, features: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    # A larger node-statistics budget lets each pass over the data grow more
    # nodes at once, so deep trees and forests need fewer passes.
    common = dict(labelCol=recipe.label, featuresCol="features", impurity="gini",
                  maxDepth=recipe.max_depth, minInstancesPerNode=recipe.min_leaf, seed=recipe.seed,
                  maxMemoryInMB=1024, cacheNodeIds=True)
    if recipe.balanced:
        common["weightCol"] = "_weight"
    if recipe.model == "forest":
        model = RandomForestClassifier(numTrees=recipe.trees, featureSubsetStrategy="sqrt",
                                       **common)
    else:
        model = DecisionTreeClassifier(**common)
    return Pipeline(stages=[assembler, model])


def with_weights(train: DataFrame, label: str) -> DataFrame:
    w = class_weights(train, label).select(F.col("label").alias(label), F.col("weight").alias("_weight"))
    return train.join(F.broadcast(w), label, "left")


def fit(train: DataFrame, recipe: Recipe, features: list[str]) -> PipelineModel:
    if recipe.balanced:
        train = with_weights(train, recipe.label)
    return estimator(recipe, features).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``prediction``, ``prob_0`` and ``prob_1``."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability"))
    return out.withColumns({"prob_0": p[0], "prob_1": p[1]})


def classification_report(scored: DataFrame, label: str, with_auc: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, accuracy.

    Only the confusion matrix (classes x classes counts) is brought back to
    build the few report rows.
    """
    spark = scored.sparkSession
    cm = {(int(r[0]), int(r[1])): r[2] for r in
          scored.groupBy(F.col(label).cast("int"), F.col("prediction").cast("int"))
          .count().collect()}
    classes = [0, 1]
    total = sum(cm.values())
    rows, f1s, precisions, recalls, supports = [], [], [], [], []
    for c in classes:
        tp = cm.get((c, c), 0)
        predicted = sum(v for (a, p), v in cm.items() if p == c)
        actual = sum(v for (a, p), v in cm.items() if a == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / actual if actual else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows.append((str(c), precision, recall, f1, actual))
        precisions.append(precision)
        recalls.append(recall)
        f1s.append(f1)
        supports.append(actual)
    k = len(classes)
    rows.append(("macro avg", sum(precisions) / k, sum(recalls) / k, sum(f1s) / k, total))

    def weighted(xs):
        return sum(x * s for x, s in zip(xs, supports)) / total if total else 0.0
    rows.append(("weighted avg", weighted(precisions), weighted(recalls), weighted(f1s), total))
    correct = sum(cm.get((c, c), 0) for c in classes)
    rows.append(("accuracy", None, None, correct / total if total else 0.0, total))
    if with_auc:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label,
                                            metricName="areaUnderROC", numBins=0).evaluate(scored)
        rows.append(("roc_auc", None, None, float(auc), total))
    return spark.createDataFrame(rows, "row_label string, precision double, recall double, "
                                       "f1 double, support bigint")


def prediction_table(scored: DataFrame, label: str, features: list[str]) -> DataFrame:
    return scored.select(F.col(label).cast("int").alias("Actual"),
                         F.col("prediction").cast("int").alias("Predicted"), "prob_0", "prob_1",
                         *features)


def feature_importance(model: PipelineModel, features: list[str]) -> DataFrame:
    """Impurity importance per feature (they sum to 1), largest first."""
    imp = model.stages[-1].featureImportances.toArray()
    spark = _active()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)],
                               "feature string, importance double")
    return df.orderBy(F.desc("importance"), F.asc("feature"))


def _active():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


def grouped_roc_auc(scored: DataFrame, groups: list[str], label: str, score: str = "prob_1") -> DataFrame:
    """Area under the ROC curve per group, ties counting half; NULL where a group has one class only.

    It is the share of (positive, negative) pairs in the right order. Negatives are
    counted per distinct score, and summed up over slices of the score range first,
    so no task holds all scores of a group.
    """
    positive = F.col(label) == 1
    counts = (scored.groupBy(*groups, F.col(score).alias("_s"), F.floor(F.col(score) * 1000).alias("_slice"))
              .agg(F.count_if(positive).alias("_p"), F.count_if(~positive).alias("_n")))
    slices = counts.groupBy(*groups, "_slice").agg(F.sum("_n").alias("_sn"))
    below = lambda n, keys, order: F.coalesce(F.sum(n).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = slices.select(*groups, "_slice", below("_sn", groups, "_slice").alias("_before"))
    won = F.col("_p") * (F.col("_before") + below("_n", [*groups, "_slice"], "_s") + F.col("_n") / 2)
    won = counts.join(slices, [*groups, "_slice"]).select(*groups, "_p", "_n", won.alias("_won"))
    pairs = F.sum("_p") * F.sum("_n")
    return won.groupBy(*groups).agg(F.when(pairs > 0, F.sum("_won") / pairs).alias("roc_auc"))


def forecast_by_month(scored: DataFrame, label: str) -> DataFrame:
    """Flights, outcomes and forecasts per month of scored rows."""
    months = scored.groupBy("Year", "Month").agg(
        F.count("*").alias("flights"), F.count_if(F.col(label) == 1).alias("cancelled"),
        F.count_if(F.col("prediction") == 1).alias("predicted"), F.sum("prob_1").alias("expected"))
    return months.join(grouped_roc_auc(scored, ["Year", "Month"], label), ["Year", "Month"], "left")


@dataclass(frozen=True)
class FlatTree:
    """A fitted tree as lists by node: the feature it splits on (-1 for a leaf), threshold, children, class-1 share."""
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    share: list[float]

    @classmethod
    def of(cls, root) -> FlatTree:
        tree, waiting = cls([], [], [], [], []), [(root, None, 0)]
        while waiting:
            node, side, parent = waiting.pop()
            if side is not None:
                side[parent] = len(tree.feature)
            leaf = node.subtreeDepth() == 0
            stats = list(node.impurityStats().stats()) if leaf else []
            tree.feature.append(-1 if leaf else node.split().featureIndex())
            tree.threshold.append(0.0 if leaf else node.split().threshold())
            tree.share.append(stats[1] / sum(stats) if len(stats) > 1 else 0.0)
            tree.left.append(-1)
            tree.right.append(-1)
            if not leaf:
                here = len(tree.feature) - 1
                waiting += [(node.leftChild(), tree.left, here), (node.rightChild(), tree.right, here)]
        return tree

    def steps(self, x: np.ndarray, free: int, grid: np.ndarray) -> np.ndarray:
        """The sum over all rows of the class-1 share at each grid value of the feature ``free``.

        At a split on that feature, all rows go both ways, each for its part of the
        grid; so a row is followed once, however many values the grid has.
        """
        out = np.zeros(len(grid) + 1)
        waiting = [(0, np.arange(len(x)), 0, len(grid))]
        while waiting:
            node, rows, low, high = waiting.pop()
            if not len(rows) or low >= high:
                continue
            f = self.feature[node]
            if f < 0:
                out[low] += len(rows) * self.share[node]
                out[high] -= len(rows) * self.share[node]
            elif f == free:
                cut = int(np.searchsorted(grid, self.threshold[node], side="right"))
                waiting += [(self.left[node], rows, low, min(high, cut)), (self.right[node], rows, max(low, cut), high)]
            else:
                goes_left = x[rows, f] <= self.threshold[node]
                waiting += [(self.left[node], rows[goes_left], low, high), (self.right[node], rows[~goes_left], low, high)]
        return np.cumsum(out)[:-1]


def partial_dependence(model: PipelineModel, train: DataFrame, features: list[str],
                       percentiles=tuple(p / 100 for p in range(5, 100, 5))) -> DataFrame:
    """Mean class-1 probability with one feature forced to each grid value.

    The grid per feature is the distinct exact percentiles of that feature over the
    training rows. Each row walks each tree once per feature, with that feature left
    free, which gives its probability at all grid values together.
    """
    fitted = model.stages[-1]
    # Trees of a forest have equal weights.
    trees = [FlatTree.of(t._java_obj.rootNode()) for t in getattr(fitted, "trees", [fitted])]
    qs = train.agg(*[F.percentile(F.col(f), list(percentiles)).alias(f) for f in features]).first()
    grids = [np.array(sorted({float(v) for v in qs[f] or []})) for f in features]

    def work(batches):
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            made = [sum(t.steps(x, i, grid) for t in trees) / len(trees) for i, grid in enumerate(grids)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([features[i] for i, g in enumerate(grids) for _ in g], pa.string()),
                 pa.array(np.concatenate(grids)), pa.array(np.concatenate(made)),
                 pa.array(np.full(sum(map(len, grids)), len(x)))], ["feature", "grid_value", "total", "n"])

    sums = train.select(*[F.col(f).cast("double").alias(f) for f in features]).mapInArrow(
        work, "feature string, grid_value double, total double, n bigint")
    return sums.groupBy("feature", "grid_value").agg((F.sum("total") / F.sum("n")).alias("mean_probability"))


_SPLIT = re.compile(r"^\s*(If|Else) \(feature (\d+) (<=|>) ([^)]+)\)\s*$")
_LEAF = re.compile(r"^\s*Predict: ([\d.eE+-]+)\s*$")


def leaf_rules(model: PipelineModel, features: list[str]) -> list[tuple[int, str, int]]:
    """(leaf index, rule, predicted class) for every leaf of a fitted tree, left to right."""
    lines = model.stages[-1].toDebugString.splitlines()[1:]
    path: list[tuple[int, str]] = []
    leaves = []
    for line in lines:
        depth = len(line) - len(line.lstrip(" "))
        m = _SPLIT.match(line)
        if m:
            while path and path[-1][0] >= depth:
                path.pop()
            name = features[int(m.group(2))]
            path.append((depth, f"{name} {m.group(3)} {float(m.group(4))!r}"))
            continue
        m = _LEAF.match(line)
        if m:
            while path and path[-1][0] >= depth:
                path.pop()
            leaves.append((len(leaves), " and ".join(c for _, c in path), int(float(m.group(1)))))
    return leaves


def tree_rules(model: PipelineModel, train: DataFrame, label: str, features: list[str]) -> DataFrame:
    """One row per leaf: its rule, training support, class-1 share and prediction."""
    tree = model.stages[-1]
    tree.setLeafCol("_leaf")
    try:
        stats = (model.transform(train).groupBy(F.col("_leaf").cast("int").alias("leaf"))
                 .agg(F.count(F.lit(1)).alias("support"), F.avg(F.col(label)).alias("class1_share")))
    finally:
        tree.setLeafCol("")
    spark = train.sparkSession
    rules = spark.createDataFrame(leaf_rules(model, features), "leaf int, rule string, prediction int")
    return (rules.join(stats, "leaf", "left")
            .select("rule", F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
                    "class1_share", "prediction"))
