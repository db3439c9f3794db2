"""Session helpers: building a session, scratch space and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows up to which a lookup side may be broadcast; above it the join shuffles.
BROADCAST_ROW_LIMIT = 1_000_000


def build_session(master: str | None = None, app: str = "contrail",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with adaptive execution and skew handling on.

    ``checkpoint_dir`` is applied only when the cluster names none, so a
    shared folder configured by the cluster always wins.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that persist "
                           "intermediate tables need a shared folder")
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/contrail-{uuid.uuid4().hex}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable, survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_spread(df: DataFrame, key: str, rows: int = 500_000, fewest: int = 32) -> DataFrame:
    """``cut_lineage``, with rows dealt by ``key`` into partitions whose number depends on the data only.

    Iterative fits sample by partition, so the same rows must lie in the same
    partitions whatever the cluster's size; and a small input is spread enough to
    keep its cores busy.
    """
    held = cut_lineage(df)
    parts = max(held.count() // rows, fewest)
    return cut_lineage(held.repartition(parts, key).sortWithinPartitions(key))


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for ``df`` only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; above the bound the side is
    returned unhinted and the join falls back to a shuffle (sort-merge) join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
