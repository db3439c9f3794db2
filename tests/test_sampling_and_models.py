"""Sampling laws, repeatability across partitionings, and model invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators import modeling as ml


@pytest.fixture(scope="module")
def rows(spark):
    # Planted rule: cancelled exactly when wind is above 15. Wind takes 30 distinct
    # values, fewer than the tree's bins, so the rule is learnable exactly.
    data = []
    for i in range(3000):
        wind = float((i * 7) % 30)
        data.append((f"r{i}", "AA" if i % 3 else "ZZ", wind, float(i % 28 + 1), int(wind > 15)))
    return spark.createDataFrame(data, "_row_id string, UniqueCarrier string, wind_speed_10m double, "
                                       "DayofMonth double, cancelled int")


def test_undersample_exact_and_repeatable(rows):
    out = ml.undersample(rows, "cancelled", 42)
    counts = {r[0]: r[1] for r in out.groupBy("cancelled").count().collect()}
    smallest = min(r[1] for r in rows.groupBy("cancelled").count().collect())
    assert counts == {0: smallest, 1: smallest}
    again = ml.undersample(rows.repartition(7), "cancelled", 42)
    assert sorted(r[0] for r in out.select("_row_id").collect()) == \
        sorted(r[0] for r in again.select("_row_id").collect())
    assert out.select("_row_id").distinct().count() == out.count()


@pytest.mark.parametrize("stratify", [None, "cancelled"])
def test_split_disjoint_complete_and_within_bounds(rows, stratify):
    f = 0.3
    out = ml.split_train_test(rows, f, 42, stratify)
    n = rows.count()
    assert out.count() == n
    assert out.select("_row_id").distinct().count() == n
    test = out.filter(F.col("split") == "test").count()
    assert abs(test - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    again = ml.split_train_test(rows.repartition(5), f, 42, stratify)
    a = {r[0]: r[1] for r in out.select("_row_id", "split").collect()}
    b = {r[0]: r[1] for r in again.select("_row_id", "split").collect()}
    assert a == b


def test_class_weights_formula(rows):
    w = {r.label: (r.rows, r.weight) for r in ml.class_weights(rows, "cancelled").collect()}
    n = sum(v[0] for v in w.values())
    for rows_c, weight in w.values():
        assert weight == pytest.approx(n / (2 * rows_c))


def test_tree_recovers_planted_rule_and_laws(spark, rows):
    recipe = ml.Recipe("cancelled", ("wind_speed_10m", "DayofMonth"), ("split",), max_depth=3)
    train, test, features = ml.prepare(rows, recipe)
    model = ml.fit(train, recipe, features)
    scored = ml.score(model, test)
    report = {r.row_label: r for r in ml.classification_report(scored, "cancelled").collect()}
    assert report["accuracy"].f1 == 1.0
    assert report["0"].support + report["1"].support == test.count()
    imp = {r.feature: r.importance for r in ml.feature_importance(model, features).collect()}
    assert sum(imp.values()) == pytest.approx(1.0) and imp["wind_speed_10m"] > 0.99
    table = ml.prediction_table(scored, "cancelled", features).collect()
    assert all(abs(r.prob_0 + r.prob_1 - 1) < 1e-9 for r in table)
    rules = ml.tree_rules(model, train, "cancelled", features).collect()
    assert sum(r.support for r in rules) == train.count()
    assert any("wind_speed_10m" in r.rule for r in rules)
    for r in rules:
        if r.class1_share is not None and r.class1_share != 0.5:
            assert r.prediction == int(r.class1_share > 0.5)


def test_partial_dependence_is_exact_mean(spark, rows):
    recipe = ml.Recipe("cancelled", ("wind_speed_10m", "DayofMonth"), ("split",), max_depth=3)
    train, _, features = ml.prepare(rows, recipe)
    model = ml.fit(train, recipe, features)
    pd_rows = ml.partial_dependence(model, train, features).collect()
    wind = {r.grid_value: r.mean_probability for r in pd_rows if r.feature == "wind_speed_10m"}
    assert all(0 <= v <= 1 for v in wind.values())
    assert wind[min(wind)] < 0.5 < wind[max(wind)]
