"""Forecasts of unseen months, partial dependence, and forum snapshots as JSON files."""

import datetime as dt
import json
import pathlib
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from contrail.operators import modeling as ml
from contrail.plans.feedback_jobs import land_forum_snapshots_job
from contrail.plans.model_jobs import score_unseen_flights
from contrail.sources.files import read_json_arrays, write_json_arrays


def plain_auc(rows):
    """The share of (positive, negative) pairs in the right order."""
    yes, no = [s for s, y in rows if y], [s for s, y in rows if not y]
    won = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    return won / (len(yes) * len(no)) if yes and no else None


def test_roc_auc_per_group_equals_counting_pairs(spark):
    draw = random.Random(1)
    groups = {1: [(draw.random(), draw.random() < 0.4) for _ in range(300)],
              2: [(draw.randint(0, 9) / 9, draw.random() < 0.5) for _ in range(300)],
              3: [(0.5, False)] * 9, 4: [(0.5, True), (0.5, False)], 5: [(0.0, False), (1.0, True), (0.9995, True), (0.9991, False)]}
    df = spark.createDataFrame([(g, s, int(y)) for g, rows in groups.items() for s, y in rows], "g int, prob_1 double, y int")
    got = {r.g: r.roc_auc for r in ml.grouped_roc_auc(df.repartition(5), ["g"], "y").collect()}
    assert got == {g: None if (a := plain_auc(rows)) is None else pytest.approx(a) for g, rows in groups.items()}


@pytest.mark.parametrize("kind", ["tree", "forest"])
def test_partial_dependence_equals_scoring_every_row_per_value(spark, kind):
    draw = np.random.default_rng(2)
    x = np.round(draw.random((600, 3)) * 20)
    rows = [(*map(float, v), int(v[0] > 9) ^ int(v[1] > 5 and v[2] < 12)) for v in x]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int").repartition(4)
    common = dict(labelCol="y", featuresCol="features", maxDepth=6, seed=3)
    model = DecisionTreeClassifier(**common) if kind == "tree" else RandomForestClassifier(numTrees=7, **common)
    names = ["a", "b", "c"]
    fitted = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), model]).fit(df)
    got = {(r.feature, r.grid_value): r.mean_probability for r in ml.partial_dependence(fitted, df, names).collect()}
    for f in names:
        grid = {g for n, g in got if n == f}
        assert grid == {float(v) for v in np.percentile(x[:, names.index(f)], range(5, 100, 5))}
        for g in list(grid)[:6]:
            forced = ml.score(fitted, df.withColumn(f, F.lit(g))).agg(F.avg("prob_1")).first()[0]
            assert got[f, g] == pytest.approx(forced, abs=1e-12)


def test_latest_year_is_scored_by_earlier_ones(spark, small):
    months = {r.Month: r for r in score_unseen_flights(spark, small).collect()}
    assert months and len({r.Year for r in months.values()}) == 1
    for r in months.values():
        assert 0 <= r.cancelled <= r.flights and 0 <= r.predicted <= r.flights and 0 <= r.expected <= r.flights
        assert r.roc_auc is None or 0 <= r.roc_auc <= 1


def test_json_arrays_survive_odd_texts_and_reruns(spark, tmp_path):
    day = lambda i: dt.date(2024, 1, i)
    texts = ['a "quoted"\nline\r\n', "é 漢 😀 \u2028", "", None, "[", "]", "x" * 100000]
    records = spark.createDataFrame([(day(1 + i % 2), f"p{i}", t) for i, t in enumerate(texts)], "run_date date, id string, content string")
    runs = spark.createDataFrame([(day(i),) for i in (1, 2, 3)], "run_date date")
    path = str(tmp_path / "posts")
    write_json_arrays(records, runs, ["run_date"], path)
    files, found = read_json_arrays(spark, path, records.schema)
    assert sorted(r.run_date for r in files.collect()) == [day(1), day(2), day(3)]
    assert {(r.run_date, r.id, r.content) for r in found.collect()} == {tuple(r) for r in records.collect()}
    written = {p.parent.name: json.loads(p.read_text()) for p in pathlib.Path(path).rglob("part-*")}
    assert written["run_date=2024-01-03"] == [] and {"id": "p3", "content": None} in written["run_date=2024-01-02"]
    write_json_arrays(records.where("id = 'p0'"), runs.where("run_date = '2024-01-01'"), ["run_date"], path)
    _, found = read_json_arrays(spark, path, records.schema)
    assert {r.id for r in found.collect()} == {"p0", "p1", "p3", "p5"}


def test_forum_files_report_what_they_hold(spark, small, tmp_path):
    got = {(r.kind, r.run_date): (r.records, r.characters) for r in land_forum_snapshots_job(spark, small, str(tmp_path)).collect()}
    posts = spark.read.parquet(f"{small}/posts.parquet").toPandas()
    comments = spark.read.parquet(f"{small}/comments.parquet").toPandas()
    forums = ["SouthwestAirlines", "Southwest_Airlines", "AmericanAir", "DeltaAirlines", "HawaiianAirlines", "frontierairlines"]
    assert len(got) == 2 * posts.run_date.nunique()
    for day, run in posts.groupby("run_date"):
        kept = run[run.subreddit.isin(forums)]
        below = comments[(comments.run_date == day) & comments.post_id.isin(kept.id) & (comments.username != "AutoModerator")]
        assert got["posts", day] == (len(kept), kept.content.str.len().sum())
        assert got["comments", day] == (len(below), below.content.str.len().sum())
