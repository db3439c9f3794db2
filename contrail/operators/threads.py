"""Reply threads of forum comments: depth, root and size, however deep they go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.forum import latest_snapshot
from contrail.session import cut_lineage


def comment_threads(comments: DataFrame) -> DataFrame:
    """One row per comment with its depth, top-level comment, direct replies and all descendants.

    Every comment looks at an ancestor twice as far away in each round, so the
    number of joins grows with the logarithm of the deepest thread. A comment
    whose chain of parents ends outside the table or runs in a circle has NULL
    depth, root and descendants.
    """
    parent = F.col("parent_id")
    top = F.coalesce(parent.startswith("t3_") | (parent == "na"), F.lit(False))
    nodes = cut_lineage(latest_snapshot(comments).select(
        "id", "post_id", top.alias("top"), F.when(parent.startswith("t1_"), F.expr("substr(parent_id, 4)")).alias("parent")))

    # size counts the comment and those below it that are nearer than ``step``.
    state = nodes.select("id", F.col("parent").alias("up"), F.when(F.col("top"), F.col("id")).alias("root_id"),
                         F.when(F.col("top"), 1).alias("depth"), F.lit(1).cast("long").alias("size"))
    step, resolved = 1, -1
    while True:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"),
                             F.col("root_id").alias("their_root"), F.col("depth").alias("their_depth"))
        climbing = state.where("up is not null")
        moved = climbing.join(above, "up", "left").select(
            "id", F.col("next").alias("up"), F.coalesce("root_id", "their_root").alias("root_id"),
            F.coalesce("depth", F.col("their_depth") + step).alias("depth"), "size")
        grown = climbing.groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("more"))
        state = cut_lineage(moved.unionByName(state.where("up is null")).join(grown, "id", "left").select(
            "id", "up", "root_id", "depth", (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")))
        # A thread that goes deeper has comments that this round resolved.
        now = state.where("root_id is not null").count()
        if now == resolved:
            break
        step, resolved = 2 * step, now

    replies = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("replies"))
    return nodes.select("id", "post_id").join(state, "id").join(replies, "id", "left").select(
        "id", "post_id", "depth", "root_id", F.coalesce("replies", F.lit(0)).alias("replies"),
        F.when(F.col("root_id").isNotNull(), F.col("size") - 1).alias("descendants"))
