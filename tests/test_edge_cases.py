"""Small cases worked out by hand: odd dates, time zones, missing measures, late carriers, translations."""

from datetime import datetime

from pyspark.sql import functions as F

from contrail.functions.columns import assemble_date
from contrail.operators.forum import recent_posts
from contrail.operators.language import translate_from_table
from contrail.operators.weather import flatten_hourly
from contrail.schemas import INPUT_SCHEMAS


def test_dates_of_odd_parts(spark):
    rows = [(2007.0, 3.0, 5.0), (2007.0, 123.0, 5.0), (2007.0, 2.0, 30.0), (2007.0, 1e300, 5.0), (2007.0, 12.0, None)]
    df = spark.createDataFrame(rows, "y double, m double, d double")
    assert [str(r[0]) for r in df.select(assemble_date(F.col("y"), F.col("m"), F.col("d"))).collect()] == [
        "2007-03-05", "None", "None", "None", "None"]


def test_recent_posts_do_not_depend_on_the_session_zone(spark):
    posts = spark.createDataFrame([
        (datetime(2024, 1, 8).date(), str(i), d, "t", "c", "u", 0, 0, "s")
        for i, d in enumerate(["2024-01-07 23:59:59", "2024-01-08 03:00:00", "2023-12-31 23:59:59", "2023-12-31 23:59:58"])],
        INPUT_SCHEMAS["posts"])
    held = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert {r.id for r in recent_posts(posts).collect()} == {"0", "2"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", held)


def test_a_missing_measure_keeps_the_hours(spark):
    hourly = (["2022-01-01T00:00", "2022-01-01T01:00"], [1.0, 2.0], [3.0, None], [0.0, 0.0], [0.0, 0.0], [0.0, 0.0], None)
    names = "time array<string>, temperature_2m array<double>, wind_speed_10m array<double>, precipitation array<double>, " \
            "rain array<double>, snowfall array<double>, visibility array<double>"
    df = spark.createDataFrame([("weather/2022/01.json", 1.0, 2.0, "2022-01-01", "2022-01-31", hourly)],
                               f"source_path string, latitude_deg double, longitude_deg double, start_date string, end_date string, "
                               f"hourly struct<{names.replace(' array', ': array')}>")
    got = flatten_hourly(df).orderBy("time").collect()
    assert [(r.temperature_2m, r.visibility) for r in got] == [(1.0, None), (2.0, None)]


def test_parts_are_translated_only_as_a_whole(spark):
    docs = spark.createDataFrame([("post", "1", ["hola", "uno dos"]), ("post", "2", ["hola", "uno tres"]), ("comment", "3", ["hi"])],
                                 "kind string, id string, parts array<string>")
    table = spark.createDataFrame([("hola", "hello"), ("hola", "hello"), ("uno", "one"), ("dos", "two"), ("tres", None)],
                                  "text string, english string")
    got = {r.id: (r.content, r.translated) for r in translate_from_table(docs, table, 4).collect()}
    assert got == {"1": ("hello one two", True), "2": ("hello uno tres", True), "3": ("hi", False)}
