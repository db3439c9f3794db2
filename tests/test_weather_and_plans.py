"""Weather helpers on odd rows, and plan shapes that matter at scale."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from contrail.operators.weather import join_weather_at_departure
from contrail.functions.columns import departure_hour
from contrail.operators import weather as wx
from contrail.plans import flight_reports as fr
from contrail.plans import weather_jobs as wj


def test_departure_hour_cases(spark):
    cases = [(5, 0), (929, 9), (930, 10), (2329, 23), (2330, 24), (2400, 24), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t bigint")
    got = [r.h for r in df.select(departure_hour(F.col("t")).alias("h")).collect()]
    assert got == [h for _, h in cases]


def test_flatten_hourly_odd_payloads(spark):
    hourly = ("struct<time: array<string>, temperature_2m: array<double>, "
              "wind_speed_10m: array<double>, precipitation: array<double>, rain: array<double>, "
              "snowfall: array<double>, visibility: array<double>>")
    schema = (f"source_path string, latitude_deg double, longitude_deg double, start_date string, "
              f"end_date string, hourly {hourly}")
    payload = (["2023-07-01T00:00", "2023-07-01T01:00", "bad"], [1.0, None, 3.0], [2.0],
               [0.0, 0.1, 0.2], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0], [9.0, 9.0, 9.0])
    rows = [("weather/2023/7.json", 1.0, 2.0, "2023-07-01", "2023-07-31", payload),
            ("weather/2023/7.json", 1.0, 2.0, "2023-07-01", "2023-07-31", payload),
            ("weather/2023/08.json", 1.0, 2.0, "2023-08-01", "2023-08-31", None)]
    out = wx.flatten_hourly(spark.createDataFrame(rows, schema)).orderBy("time").collect()
    assert len(out) == 2
    assert (out[0].year, out[0].month, out[0].temperature_2m, out[0].wind_speed_10m) == (2023, 7, 1.0, 2.0)
    assert out[1].temperature_2m is None and out[1].wind_speed_10m is None


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_prunes_columns_and_stays_in_the_jvm(spark, small):
    plan = _plan(fr.carrier_delay_ranking(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The legacy scan reads only the carrier and the five delay causes.
    assert "ReadSchema: struct<UniqueCarrier:string,CarrierDelay:double" in plan


def test_flight_weather_join_is_an_equi_join(spark, small):
    plan = _plan(wj.flight_weather_table(spark, small))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_departure_hour_in_utc(spark):
    """Made-up flights around both clock changes of a zone, midnight and odd clock times."""
    day = datetime.date
    cases = [("NYC", day(2023, 7, 1), 1215, "2023-07-01 16:00"), ("NYC", day(2023, 7, 1), 2045, "2023-07-02 01:00"),
             ("NYC", day(2023, 3, 12), 230, "2023-03-12 08:00"), ("NYC", day(2023, 3, 12), 315, "2023-03-12 07:00"),
             ("NYC", day(2023, 11, 5), 115, "2023-11-05 05:00"), ("NYC", day(2023, 11, 5), 215, "2023-11-05 07:00"),
             ("NYC", day(2023, 12, 31), 2400, "2024-01-01 05:00"), ("NOZONE", day(2023, 7, 1), 2345, "2023-07-02 00:00"),
             ("DEL", day(2023, 7, 1), 600, "2023-07-01 01:00"), ("NYC", day(2023, 7, 1), 1261, None),
             ("NYC", day(2023, 7, 1), 2401, None), ("NYC", day(2023, 7, 1), None, None), ("NYC", None, 900, None)]
    flights = spark.createDataFrame(
        [(d, "AA", i, o, "X", t, 0.0, None, None) for i, (o, d, t, _) in enumerate(cases)] * 2,
        "Date date, UniqueCarrier string, FlightNum int, Origin string, Dest string, CRSDepTime long, Cancelled double, "
        "CancellationCode string, WeatherDelay double")
    origins = spark.createDataFrame([("NYC", 40.6, -73.8), ("DEL", 28.6, 77.1)], "Origin string, latitude double, longitude double")
    zones = spark.createDataFrame([("NYC", "America/New_York"), ("DEL", "Asia/Kolkata")], "Origin string, zone string")
    hourly = spark.sql("""SELECT timestamp_ntz'2023-07-02 01:00' AS time, 40.6D AS latitude_deg, -73.8D AS longitude_deg, 7D AS temperature_2m,
        NULL::double AS wind_speed_10m, 0D AS precipitation, 0D AS rain, 0D AS snowfall, 0D AS visibility""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = join_weather_at_departure(flights, origins, zones, hourly).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(got) == 2 * len(cases)
    for r in got:
        expected = cases[r.FlightNum][3]
        assert (r.departure_hour and r.departure_hour.strftime("%Y-%m-%d %H:%M")) == expected, cases[r.FlightNum]
        assert r.matched == (r.FlightNum == 1) and r.temperature_2m == (7 if r.matched else None)
