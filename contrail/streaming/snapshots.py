"""Streaming ingest of weekly snapshots into an append-only table with one current row per id.

Snapshot files are read as a file stream in arrival order with a declared
schema. A micro-batch only appends its own rows, as a part of the table; readers
reduce all parts to the row with the latest ``run_date`` of every id. Where many
parts have gathered, a compaction writes the current rows as one new part and
records which parts it replaces. Parts are never changed, so readers and writers
don't disturb each other, and replaced parts stay until the table's owner removes
them (``replaced_parts`` names them).

The stream's checkpoint records which files each batch read, so a stop and restart
resumes where it left off. A replayed batch writes the same part again, and a
snapshot read twice or late changes nothing, as the newest ``run_date`` wins.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.operators.forum import latest_snapshot

PART = "part"
# Parts that a reader merges before they are compacted.
COMPACT_FROM = 64
REPLACED = StructType([StructField("compacted", StringType()), StructField("replaced", StringType())])


def _rows(target: str) -> str:
    return f"{target.rstrip('/')}/rows"


def _commits(target: str) -> str:
    return f"{target.rstrip('/')}/compactions"


def _existing(load) -> DataFrame | None:
    """What ``load`` reads; None only where the path does not exist yet."""
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _parts(rows: DataFrame) -> set[str]:
    found = (re.search(rf"/{PART}=([^/]+)/", file) for file in rows.inputFiles())
    return {m[1] for m in found if m}


def replaced_parts(spark: SparkSession, target: str) -> set[str]:
    """Parts under ``rows`` that no reader needs: compacted ones, and compactions that were never completed."""
    rows = _existing(lambda: spark.read.parquet(_rows(target)))
    if rows is None:
        return set()
    commits = _existing(lambda: spark.read.schema(REPLACED).parquet(_commits(target)))
    done = commits.collect() if commits is not None else []
    complete = {r.compacted for r in done}
    unfinished = {p for p in _parts(rows) if p.startswith("compacted-") and p not in complete}
    return {r.replaced for r in done} | unfinished


def all_snapshots(spark: SparkSession, target: str, schema: StructType) -> DataFrame | None:
    """All rows that readers need, old states of an id included as far as no compaction dropped them."""
    gone = replaced_parts(spark, target)
    with_part = StructType([*schema.fields, StructField(PART, StringType())])
    rows = _existing(lambda: spark.read.schema(with_part).parquet(_rows(target)))
    return None if rows is None else rows.where(~F.col(PART).isin(*gone) if gone else F.lit(True)).drop(PART)


def current_table(spark: SparkSession, target: str, schema: StructType, key: str = "id",
                  order: str = "run_date") -> DataFrame | None:
    """The latest row of every id; None where nothing has been ingested yet."""
    rows = all_snapshots(spark, target, schema)
    return None if rows is None else latest_snapshot(rows, key, order)


def compact(spark: SparkSession, target: str, schema: StructType, key: str = "id", order: str = "run_date") -> None:
    """Write the current table as one part that replaces all parts so far.

    The list of replaced parts is written last and completes it: before that,
    readers do not see the new part. Parts appended meanwhile stay as they are.
    """
    rows = _existing(lambda: spark.read.parquet(_rows(target)))
    if rows is None:
        return
    live = sorted(_parts(rows) - replaced_parts(spark, target))
    name = f"compacted-{uuid.uuid4().hex}"
    held = spark.read.schema(StructType([*schema.fields, StructField(PART, StringType())])).parquet(_rows(target))
    current = latest_snapshot(held.where(F.col(PART).isin(*live)).drop(PART), key, order)
    current.write.parquet(f"{_rows(target)}/{PART}={name}")
    spark.createDataFrame([(name, p) for p in live], REPLACED).coalesce(1).write.mode("append").parquet(_commits(target))


def ingest_snapshots(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     schema: StructType, key: str = "id", order: str = "run_date",
                     files_per_batch: int | None = None, compact_from: int | None = COMPACT_FROM) -> DataFrame:
    """Append every snapshot file that has landed to ``target`` and return the current table.

    Runs the stream until the files present at start are consumed
    (``availableNow``); call again after more files land, or after a stop. From
    ``compact_from`` parts on the table is compacted afterwards; None never does,
    which keeps all old states.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Each stream names its parts after its checkpoint: a new one starts its batches at 0 again.
    stream = hashlib.md5(checkpoint.encode()).hexdigest()

    def append(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{_rows(target)}/{PART}=batch-{stream}-{number}")

    # Every snapshot lands as its own folder of parquet files under ``landing``.
    query = (reader.parquet(f"{landing.rstrip('/')}/*/").writeStream.foreachBatch(append)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if compact_from is not None:
        rows = _existing(lambda: spark.read.parquet(_rows(target)))
        if rows is not None and len(_parts(rows) - replaced_parts(spark, target)) >= compact_from:
            compact(spark, target, schema, key, order)
    return current_table(spark, target, schema, key, order)
