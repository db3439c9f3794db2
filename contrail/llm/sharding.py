"""Even shards that keep linked rows together, by balanced label propagation.

Rows of a group (equal texts, say) are linked. Rows start in the order of their
group's hash, cut into shards of equal row counts, so few groups begin in several
shards. In each round, rows whose group is mostly elsewhere want to move there.
Moves are granted as far as quotas allow: what a shard takes in, it gives up in
other moves or in rows without links, so all sizes stay as they were. (After
Ugander and Backstrom, 2013.)

Rows are numbered by buckets of a hash, and a large group has several, so no group
and no shard meets in one task. Only what a row holds decides where it goes, not the
layout of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import cut_lineage, small_side
from contrail.sources.tables import table_path

SHARDS = 16
ROUNDS = 8
# Share of a shard from which on a group fills it and its other rows go elsewhere.
FULL = 0.95
BUCKET_ROWS = 20_000


def number_rows(rows: DataFrame, within: Column, bucket: Column, *order: str) -> DataFrame:
    """Add ``number``, from 0 without gaps for each value of ``within``, by ``bucket`` and then by ``order``."""
    rows = rows.withColumn("_w", within).withColumn("_b", bucket)
    counts = rows.groupBy("_w", "_b").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_w").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_w", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_w", "_b").orderBy(*order)) - 1
    return rows.join(small_side(starts), ["_w", "_b"]).withColumn("number", F.col("_start") + place).drop("_w", "_b", "_start")


def _in_group_order(rows: DataFrame, group: str, buckets: int) -> DataFrame:
    """Rows as ``own``, numbered in ``row`` by group; ``g`` is the group of linked rows, else NULL."""
    plain = [c for c in rows.columns if "map<" not in rows.schema[c].dataType.simpleString()]
    held = rows.select(F.struct(*rows.columns).alias("own"), F.col(group).alias("g0"), F.xxhash64(*plain).alias("h"))
    linked = held.groupBy(F.col("g0").alias("g")).agg(F.count("*").alias("n")).where("n > 1 and g is not null")
    held = held.join(small_side(cut_lineage(linked)), F.col("g0") == F.col("g"), "left")
    key = F.when(F.col("g0").isNull(), F.col("h")).otherwise(F.xxhash64("g0"))
    large = F.col("n") > BUCKET_ROWS
    parts = F.ceil(F.col("n") / BUCKET_ROWS)
    bucket = F.struct(F.pmod(key, F.lit(buckets)), F.when(large, key).otherwise(0), F.when(large, F.pmod("h", parts)).otherwise(0))
    numbered = number_rows(held.withColumn("k", key), F.lit(0), bucket, "k", "h")
    return numbered.select(F.col("number").alias("row"), "own", "g")


def grant(wanted: list[list[int]], free: list[int]) -> tuple[list[list[int]], list[list[int]]]:
    """Moves granted between shards, and moves of rows without links that make up for them."""
    n = len(free)
    moves = [list(row) for row in wanted]
    net = lambda b: sum(moves[a][b] for a in range(n)) - sum(moves[b])
    while over := [b for b in range(n) if net(b) > free[b]]:
        for b in over:
            excess = net(b) - free[b]
            for a in sorted(range(n), key=lambda a: -moves[a][b]):
                less = min(moves[a][b], max(excess, 0))
                moves[a][b] -= less
                excess -= less
    fill = [[0] * n for _ in range(n)]
    gain = [net(b) for b in range(n)]
    for a in range(n):
        for b in range(n):
            part = min(max(gain[a], 0), max(-gain[b], 0))
            fill[a][b] += part
            gain[a] -= part
            gain[b] += part
    return moves, fill


def assign_shards(rows: DataFrame, group: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps in each shard).

    Sizes differ by one row at most. Rows with equal values of ``group`` share a
    shard as far as sizes allow; NULL links no rows. A group larger than a shard
    fills several. Other columns stay, but for those of the two names. Equal rows
    are interchangeable; all others keep their place whatever the input's layout.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    buckets = total // BUCKET_ROWS + 1
    state = cut_lineage(_in_group_order(rows, group, buckets)
                        .withColumn("shard", F.floor(F.col("row") * shards / total).cast("int")))
    bucket = F.pmod(F.xxhash64("row"), F.lit(buckets))

    for _ in range(ROUNDS):
        held = state.where("g is not null").groupBy("g", "shard").agg(F.count("*").alias("n"))
        held = held.where(F.col("n") < FULL * total / shards)
        # Of equal counts, the group's own hash picks the shard: ties spread over all.
        best = F.struct("n", F.xxhash64("g", "shard"), "shard")
        targets = (held.groupBy("g").agg(F.max(best).alias("best"), F.collect_set("shard").alias("open"))
                   .where(F.size("open") > 1).select("g", F.col("best.shard").alias("target"), "open"))
        movers = state.join(small_side(cut_lineage(targets)), "g").where("shard != target and array_contains(open, shard)").select(
            "row", "shard", "target")
        movers = cut_lineage(movers)
        wanted = [[0] * shards for _ in range(shards)]
        for r in movers.groupBy("shard", "target").count().collect():
            wanted[r["shard"]][r["target"]] = r["count"]
        free = [0] * shards
        for r in state.where("g is null").groupBy("shard").count().collect():
            free[r["shard"]] = r["count"]
        moves, fill = grant(wanted, free)
        if not any(map(any, moves)):
            break
        quota = F.array(*[F.lit(x) for row in moves for x in row])[F.col("shard") * shards + F.col("target")]
        moved = number_rows(movers, F.struct("shard", "target"), bucket, "row").where(F.col("number") < quota).select("row", "target")
        # Rows without links leave each shard in the order of their numbers, shard by shard.
        leaving = number_rows(state.where("g is null").select("row", "shard"), F.col("shard"), bucket, "row")
        ends = [[sum(row[:b + 1]) for b in range(shards)] for row in fill]
        to = F.array(*[F.array(*map(F.lit, row)) for row in ends])[F.col("shard")]
        leaving = leaving.where(F.col("number") < to[shards - 1]).select(
            "row", F.size(F.filter(to, lambda end: end <= F.col("number"))).alias("target"))
        state = cut_lineage(state.join(moved.union(leaving), "row", "left").withColumn(
            "shard", F.coalesce("target", "shard")).drop("target"))
    return number_rows(state, F.col("shard"), bucket, "row").select("own.*", "shard", F.col("number").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts; equal texts share a shard."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same"))
    return assign_shards(rows, "same").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
