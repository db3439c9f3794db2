"""Award rankings against a plain parser, source columns without a place, and every model recipe's report."""

import html
import re

import duckdb
import pytest

from contrail.operators.modeling import RECIPES
from contrail.plans import flight_reports, model_jobs


def plain_rankings(small):
    """Rankings by patterns over the raw pages, from the latest copy of each."""
    con = duckdb.connect()
    pages = con.sql(f"SELECT url, arg_max(html, fetched_at) FROM '{small}/web_pages.parquet' GROUP BY url").fetchall()
    codes = dict(con.sql(f"SELECT name, code FROM '{small}/airline_names.parquet'").fetchall())
    out = {}
    for url, page in pages:
        if year := re.search(r"/top-100-airlines-(\d+)/", url):
            found = []
            for tag, kind in (("h2", "mb-g"), ("h4", "mb-2")):
                if tag == "h4" or year[1] == "2017":
                    blocks = re.findall(rf'<div class="(?=[^"]*\brow\b)(?=[^"]*{kind})(?=[^"]*awards-list)[^"]*">.*?<{tag}[^>]*>(.*?)</{tag}>', page, re.S)
                    found += [html.unescape(re.sub("<[^>]+>", "", b)).strip() for b in blocks]
            out |= {(int(year[1]), rank): (name, codes.get(name) or None) for rank, name in enumerate(found, 1)}
    return out


def test_source_columns_without_a_place(spark, small):
    got = {tuple(r) for r in flight_reports.unmapped_source_columns(spark, small).collect()}
    assert got == {("flights_sample", c) for c in ("AIRLINE", "ORIGIN_CITY", "DEST_CITY")}


@pytest.mark.parametrize("name", ["weather_cancel_tree_among_cancelled", "weather_cancel_tree_balanced", "weather_delay_forest"])
def test_reports_of_recipes_add_up(spark, small, name):
    report = {r.row_label: r for r in model_jobs.recipe_report(spark, small, name).collect()}
    total = report["accuracy"].support
    assert report["0"].support + report["1"].support == total > 0
    assert ("roc_auc" in report) == (RECIPES[name].model == "forest")
    right = sum(report[c].recall * report[c].support for c in "01")
    assert report["accuracy"].f1 == pytest.approx(right / total)
    assert report["macro avg"].f1 == pytest.approx((report["0"].f1 + report["1"].f1) / 2)
    if "roc_auc" in report:
        assert 0 <= report["roc_auc"].f1 <= 1


def test_predictions_are_made_once(spark, small):
    fitted = model_jobs.fit_recipe(spark, small, "cancel_tree_balanced")
    assert "UDF" not in fitted.scored_test._jdf.queryExecution().optimizedPlan().toString()
    assert fitted.scored_test.count() == fitted.test.count() > 0


def test_forests_use_few_partitions(spark, small):
    fitted = model_jobs.fit_recipe(spark, small, "weather_delay_forest")
    assert fitted.train.rdd.getNumPartitions() == model_jobs.FOREST_PARTITIONS
    assert fitted.scored_test.rdd.getNumPartitions() <= model_jobs.FOREST_PARTITIONS
