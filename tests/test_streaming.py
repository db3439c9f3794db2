"""Snapshot ingest: restart, late and repeated snapshots, against a brute-force latest row."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile

from pyspark.sql import functions as F

from contrail.operators.forum import version_history
from contrail.streaming.snapshots import all_snapshots, compact, current_table, ingest_snapshots, replaced_parts

SCHEMA = "run_date date, id string, title string, score int"


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def test_ingest_restart_late_and_repeated_snapshots(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    d = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(4)]
    # Made-up forum snapshots: ids return with rising scores, one arrives weeks late.
    snaps = {
        "s1": [(d[0], "a", "t", 1), (d[0], "b", "t", 1), (d[0], "a", "t", 1)],
        "s2": [(d[1], "a", "t", 5), (d[1], "c", "t", 2)],
        "s3": [(d[3], "b", "t", 9)],
        "s4_late": [(d[2], "b", "t", 4), (d[2], "d", "t", 3)],
    }
    _land(spark, snaps["s1"], f"{landing}/s1")
    _land(spark, snaps["s2"], f"{landing}/s2")
    first = ingest_snapshots(spark, landing, target, ckpt, spark.createDataFrame([], SCHEMA).schema,
                             files_per_batch=1)
    assert sorted(r.id for r in first.collect()) == ["a", "b", "c"]
    # Restart after a stop; the newest snapshot comes before a late older one,
    # and the first snapshot is delivered again.
    _land(spark, snaps["s3"], f"{landing}/s3")
    _land(spark, snaps["s4_late"], f"{landing}/s4_late")
    _land(spark, snaps["s1"], f"{landing}/s1_again")
    final = ingest_snapshots(spark, landing, target, ckpt, spark.createDataFrame([], SCHEMA).schema,
                             files_per_batch=1)
    got = {r.id: (r.run_date, r.score) for r in final.collect()}
    expected = {}
    for rows in snaps.values():
        for run_date, i, _, score in rows:
            if i not in expected or run_date > expected[i][0]:
                expected[i] = (run_date, score)
    assert got == expected
    assert final.count() == final.select(F.col("id")).distinct().count()


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet")}


def test_a_batch_writes_its_own_rows_only_and_compaction_keeps_the_table(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.createDataFrame([], SCHEMA).schema
    day = lambda i: dt.date(2024, 1, 7) + dt.timedelta(days=7 * i)
    expected = {}
    for i in range(5):
        rows = [(day(i), f"{k}", "t", 10 * i + k) for k in range(i, i + 4)]
        expected |= {r[1]: r for r in rows}
        _land(spark, rows, f"{base}/landing/s{i}")
        before = _files(f"{base}/table")
        ingest_snapshots(spark, f"{base}/landing", f"{base}/table", f"{base}/ckpt", schema, compact_from=None)
        after = _files(f"{base}/table")
        assert before.items() <= after.items() and len(after) == len(before) + 1
    read = lambda: {r.id: tuple(r) for r in current_table(spark, f"{base}/table", schema).collect()}
    assert read() == expected and all_snapshots(spark, f"{base}/table", schema).count() == 20
    compact(spark, f"{base}/table", schema)
    assert read() == expected and all_snapshots(spark, f"{base}/table", schema).count() == len(expected)
    assert len(replaced_parts(spark, f"{base}/table")) == 5
    # A compaction that stopped before its list was written is not seen.
    spark.createDataFrame([(day(9), "lost", "t", 1)], SCHEMA).write.parquet(f"{base}/table/rows/part=compacted-0")
    _land(spark, [(day(6), "0", "t", 99)], f"{base}/landing/s6")
    # A new checkpoint reads all files again, which changes nothing but the new row.
    ingest_snapshots(spark, f"{base}/landing", f"{base}/table", f"{base}/other", schema, compact_from=2)
    assert read() == expected | {"0": (day(6), "0", "t", 99)}
    assert current_table(spark, f"{base}/nothing", schema) is None


def test_versions_of_posts(spark):
    day = lambda i: dt.date(2024, 1, 7) + dt.timedelta(days=7 * i)
    rows = [(day(0), "a", "x", 1, 0), (day(1), "a", "x", 1, 0), (day(2), "a", "X", 4, 0), (day(3), "a", "x", 3, 2),
            (day(3), "a", "x", 3, 2), (day(1), "b", None, 1, 1), (day(2), "b", None, 1, 1)]
    df = spark.createDataFrame(rows, "run_date date, id string, title string, score int, commentCount int")
    got = sorted((tuple(r) for r in version_history(df.repartition(3)).collect()), key=lambda r: r[:2])
    assert got == [("a", day(0), day(2), "x", 1, 0, None, None), ("a", day(2), day(3), "X", 4, 0, 3, 0),
                   ("a", day(3), None, "x", 3, 2, -1, 2), ("b", day(1), None, None, 1, 1, None, None)]
