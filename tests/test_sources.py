"""Round trips through the file sources and sinks, with odd text."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from contrail.operators.flights import disrupted_flights
from contrail.operators.forum import incomplete_rows
from contrail.plans.weather_jobs import weather_json_to_parquet_job
from contrail.sources.files import (read_csv, read_json_records, read_json_tuples, read_parquet,
                                    write_csv, write_parquet, write_parquet_files)


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_with_quoted_multiline_text(spark):
    # Made-up posts with commas, quotes and blank lines inside the body.
    rows = [("1", 'He said "no", then left.\n\nSecond paragraph, too.', 3),
            ("2", "", 0), ("3", None, None)]
    df = spark.createDataFrame(rows, "id string, content string, score int")
    path = os.path.join(_tmp(), "posts")
    write_csv(df, path, partition_by=("score",))
    back = read_csv(spark, path, schema="id string, content string, score int")
    got = {r.id: r.content for r in back.collect()}
    assert got["1"] == rows[0][1]
    assert got["3"] is None


def test_parquet_recursive_and_file_count(spark):
    base = _tmp()
    df = spark.range(100).withColumnRenamed("id", "n")
    write_parquet(df, f"{base}/a/x", files=3)
    write_parquet(df, f"{base}/b", files=1, compression="none")
    assert len([f for f in os.listdir(f"{base}/a/x") if f.endswith(".parquet")]) == 3
    assert read_parquet(spark, base, recursive=True, glob="*.parquet").count() == 200


def test_json_records_and_tuples(spark):
    base = _tmp()
    with open(f"{base}/one.json", "w") as f:
        json.dump({"id": "a", "n": 1}, f)
    with open(f"{base}/many.json", "w") as f:
        json.dump([{"id": "b", "n": 2}, {"id": "c", "n": None}], f)
    recs = read_json_records(spark, base, "id string, n int")
    assert sorted((r.id, r.n) for r in recs.collect()) == [("a", 1), ("b", 2), ("c", None)]
    tdir = _tmp()
    with open(f"{tdir}/2019.json", "w") as f:
        json.dump([[2019, 1, "Árbol Air"], [2019, 2, "Other, Inc."]], f)
    tuples = read_json_tuples(spark, tdir, ["year", "rank", "airline"], ["int", "int", "string"])
    assert sorted(tuple(r) for r in tuples.collect()) == [(2019, 1, "Árbol Air"), (2019, 2, "Other, Inc.")]


def test_weather_json_conversion_reads_month_from_path(spark):
    base = _tmp()
    os.makedirs(f"{base}/weather/2023")
    payload = {"latitude_deg": 1.0, "longitude_deg": 2.0, "start_date": "2023-07-01",
               "end_date": "2023-07-31",
               "hourly": {"time": ["2023-07-01T00:00"], "temperature_2m": [20.5],
                          "wind_speed_10m": [3.0], "precipitation": [0.0], "rain": [0.0],
                          "snowfall": [0.0], "visibility": [1000.0]}}
    with open(f"{base}/weather/2023/7.json", "w") as f:
        json.dump([payload, payload], f)
    out = weather_json_to_parquet_job(spark, f"{base}/weather/*/*.json", f"{base}/hourly").collect()
    assert len(out) == 1 and (out[0].year, out[0].month, out[0].temperature_2m) == (2023, 7, 20.5)


def test_incomplete_rows_and_disrupted_kinds(spark, small):
    from contrail.operators.flights import canonical_flights
    flights = canonical_flights(spark, small)
    gaps = incomplete_rows(flights, ["CRSArrTime"])
    assert gaps.filter("CRSArrTime IS NOT NULL").count() == 0
    counts = {k: disrupted_flights(flights, k).count()
              for k in ("cancelled", "coded", "weather", "diverted")}
    assert counts["weather"] <= counts["coded"] <= counts["cancelled"]


def test_a_fixed_number_of_files_takes_whole_pieces(spark, tmp_path):
    df = spark.range(0, 1200, 1, 12).selectExpr("id", "id div 100 AS piece")
    for files in (2, 9):
        out = str(tmp_path / f"out{files}")
        write_parquet_files(df, out, files, str(tmp_path / f"parts{files}"))
        held = spark.read.parquet(out).withColumn("file", F.input_file_name())
        assert held.select("id").distinct().count() == held.count() == 1200
        assert held.select("file").distinct().count() == files
        if files == 2:
            assert held.select("file", "piece").distinct().count() == 12
