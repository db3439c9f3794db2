"""Raw flight CSV lines and reply threads, with results worked out by hand."""

import datetime
import os

import pytest

from contrail.operators.flight_csv import LINES, landed_flights, malformed_lines
from contrail.operators.threads import comment_threads
from contrail.plans.flight_reports import land_flight_csv_job
from contrail.sources.tables import table_path

CSV = {
    "modern.csv": ["FL_DATE,OP_CARRIER,ORIGIN_CITY,CRS_DEP_TIME,DEP_DELAY,Unnamed: 27",
                   '2018-01-31,WN,"Austin, ""TX""",1745.0,,',
                   "2018-02-30, w ,x,NA,-3,",
                   '2018-01-31,"A,""B""",x,5,1.5,',
                   "2018-01-31,WN,x",
                   '2018-01-31,"WN,x,1,2,'],
    "legacy.csv": ["Year,Month,DayofMonth,UniqueCarrier,FlightNum", "2004,2,3,AA,17", "2004,2,NA,NA,x"],
}


def test_csv_lines_become_flights(spark):
    rows = [(f, i, line) for f, lines in CSV.items() for i, line in enumerate(lines, 1)] + [("headless.csv", 2, "a,b")]
    lines = spark.createDataFrame(rows, LINES)
    got = landed_flights(lines).orderBy("file_name", "line_no").select(
        "file_name", "line_no", "Date", "UniqueCarrier", "CRSDepTime", "DepDelay", "FlightNum", "Origin").collect()
    assert [tuple(r) for r in got] == [
        ("legacy.csv", 2, datetime.date(2004, 2, 3), "AA", None, None, 17, None),
        ("legacy.csv", 3, None, None, None, None, None, None),
        ("modern.csv", 2, datetime.date(2018, 1, 31), "WN", 1745, None, None, None),
        ("modern.csv", 3, None, " w ", None, -3.0, None, None),
        ("modern.csv", 4, datetime.date(2018, 1, 31), 'A,"B"', 5, 1.5, None, None)]
    bad = {(r.file_name, r.line_no) for r in malformed_lines(lines).collect()}
    assert bad == {("modern.csv", 5), ("modern.csv", 6), ("headless.csv", 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_line_is_landed_or_set_aside(spark, data_root, tmp_path, folder):
    source = table_path(os.path.join(data_root, folder), "flight_csv_lines")
    landed = land_flight_csv_job(spark, source, f"{tmp_path}/flights", f"{tmp_path}/malformed")
    lines, bad = spark.read.parquet(source), spark.read.parquet(f"{tmp_path}/malformed")
    assert landed.count() + bad.count() + lines.where("line_no = 1").count() == lines.count()
    assert landed.where("Date is not null and Origin is not null").count() > 0.9 * landed.count()


def test_threads_with_circles_and_missing_parents(spark):
    chain = [("c0", "t3_p")] + [(f"c{i}", f"t1_c{i - 1}") for i in range(1, 21)]
    odd = [("a", "t1_b"), ("b", "t1_a"), ("under", "t1_a"), ("lost", "t1_gone"), ("below", "t1_lost"),
           ("what", "x"), ("alone", "na")]
    rows = [(i, "p", parent, datetime.date(2024, 1, 1)) for i, parent in chain + odd]
    df = spark.createDataFrame(rows + [("alone", "p", "t1_c0", datetime.date(2023, 1, 1))],
                               "id string, post_id string, parent_id string, run_date date")
    got = {r.id: tuple(r)[2:] for r in comment_threads(df).collect()}
    assert len(got) == len(rows)
    for i in range(21):
        assert got[f"c{i}"] == (i + 1, "c0", int(i < 20), 20 - i)
    assert got["alone"] == (1, "alone", 0, 0)
    assert got["a"] == (None, None, 2, None) and got["lost"] == (None, None, 1, None)
    assert got["below"] == got["what"] == (None, None, 0, None)
    assert comment_threads(df.limit(0)).count() == 0


def test_a_folder_of_files_lands_with_line_numbers(spark, tmp_path):
    """Files are cut into small blocks here, so that several tasks read each of them."""
    folder = tmp_path / "flights"
    (folder / "more").mkdir(parents=True)
    lines = ["FL_DATE,OP_CARRIER,ORIGIN"] + [f"2018-01-{i % 28 + 1:02d},C{i},XYZ" for i in range(3000)]
    lines[100] = "cut short"
    (folder / "a.csv").write_text("\n".join(lines) + "\n")
    (folder / "more" / "b.csv").write_text("\r\n".join(lines[:50]))
    (folder / "more" / "empty.csv").write_text("")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        landed = land_flight_csv_job(spark, str(folder), f"{tmp_path}/out", f"{tmp_path}/malformed")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = {(r.file_name, r.line_no): r.UniqueCarrier for r in landed.collect()}
    assert got == {("a.csv", i + 1): f"C{i - 1}" for i in range(1, 3001) if i != 100} | {
        ("more/b.csv", i + 1): f"C{i - 1}" for i in range(1, 50)}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/malformed").collect()] == [("a.csv", 101, "cut short")]


def test_very_long_lines_are_set_aside(spark):
    wide, quotes = ",".join(['"a,b"'] * 200_000), '"' + '""' * 300_000 + '"'
    rows = [("x.csv", 1, "FL_DATE,ORIGIN"), ("x.csv", 2, wide), ("x.csv", 3, quotes), ("x.csv", 4, f"2018-01-01,{quotes}")]
    lines = spark.createDataFrame(rows, LINES)
    assert {r.line_no for r in malformed_lines(lines).collect()} == {2, 3}
    assert [len(r.Origin) for r in landed_flights(lines).collect()] == [300_000]
