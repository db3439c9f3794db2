"""Forum posts and comments: latest snapshot per id, carrier coding and documents.

Posts and comments land once per weekly snapshot, so the same id can appear
several times with rising counts. Every job first reduces them to the latest
snapshot per id with one aggregation (``max_by``), which combines map-side,
so a hot id never funnels all its rows into one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Forum name -> carrier code (exact, case-sensitive).
FORUM_CARRIERS = {
    "SouthwestAirlines": "WN",
    "Southwest_Airlines": "WN",
    "AmericanAir": "AA",
    "DeltaAirlines": "DL",
    "delta": "DL",
    "HawaiianAirlines": "HA",
    "frontierairlines": "F9",
}

DELETED = "[deleted]"
BOT_AUTHORS = ("AutoModerator",)


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Exact lookup in a small constant mapping, inlined as a map literal (no join)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key) if pairs else F.lit(None).cast("string")


def latest_snapshot(df: DataFrame, key: str = "id", order: str = "run_date") -> DataFrame:
    """One row per ``key``: the row of its latest ``order`` value.

    Rows equal in (key, order) are copies, so the pick is deterministic.
    """
    cols = df.columns
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """'' in any text column becomes NULL."""
    return df.select(*[F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
                       if f.dataType.typeName() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without a NULL in any column."""
    return df.na.drop(how="any")


def incomplete_rows(df: DataFrame, subset=None) -> DataFrame:
    """Audit: only the rows with a NULL in any (or any named) column."""
    cols = list(subset or df.columns)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def coded_posts(posts: DataFrame, forums: dict[str, str] = FORUM_CARRIERS) -> DataFrame:
    """Latest state of each post from a mapped forum, complete, with its carrier code."""
    latest = complete_rows(blanks_to_null(latest_snapshot(posts)))
    coded = latest.withColumn("Code", lookup(forums, F.col("subreddit"))).filter(F.col("Code").isNotNull())
    return coded.select("id", "run_date", F.col("date").try_cast("timestamp_ntz").alias("date"),
                        "title", "content", "username", "commentCount", "score", "subreddit", "Code")


def coded_comments(comments: DataFrame, posts_coded: DataFrame) -> DataFrame:
    """Latest state of each complete comment, with the carrier code of its kept post."""
    latest = complete_rows(blanks_to_null(latest_snapshot(comments)))
    latest = latest.filter(~F.col("username").isin(*BOT_AUTHORS))
    codes = posts_coded.select(F.col("id").alias("post_id"), "Code")
    return latest.join(codes, "post_id", "inner").select(
        "id", "run_date", F.col("date").try_cast("timestamp_ntz").alias("date"), "content",
        "username", "score", "post_id", "parent_id", "Code")


def forum_documents(posts_coded: DataFrame, comments_coded: DataFrame) -> DataFrame:
    """Posts (title, space, body) and comments as (kind, id, date, content, Code, parts).

    ``parts`` holds the texts that make up the content.
    """
    p = (posts_coded.filter((F.col("title") != DELETED) & (F.col("content") != DELETED))
         .select(F.lit("post").alias("kind"), "id", "date",
                 F.concat_ws(" ", "title", "content").alias("content"), "Code",
                 F.array("title", "content").alias("parts")))
    c = (comments_coded.filter(F.col("content") != DELETED)
         .select(F.lit("comment").alias("kind"), "id", "date", "content", "Code",
                 F.array("content").alias("parts")))
    return p.unionByName(c)


def posts_latest_dated(posts: DataFrame) -> DataFrame:
    """Latest state of each post with ``date`` read as a timestamp (NULL if unreadable)."""
    return latest_snapshot(posts).withColumn("date", F.col("date").try_cast("timestamp_ntz"))


def recent_posts(posts: DataFrame, end: str = "2024-01-07 23:59:59", days: int = 7) -> DataFrame:
    """Posts dated within the trailing ``days`` before ``end``, both ends inclusive."""
    end_ts = datetime.fromisoformat(end)
    start_ts = end_ts - timedelta(days=days)
    latest = posts_latest_dated(posts)
    return (latest.filter(F.col("date").between(F.lit(start_ts.isoformat(" ")).cast("timestamp_ntz"),
                                                F.lit(end_ts.isoformat(" ")).cast("timestamp_ntz")))
            .select("id", "date", "title", "subreddit", "score"))


def oldest_posts(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` oldest posts by date, then id, with their 1-based rank."""
    latest = posts_latest_dated(posts).filter(F.col("date").isNotNull())
    top = latest.orderBy("date", "id").limit(k)
    w = Window.orderBy("date", "id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "date", "title",
                      "subreddit")


def keyword_search(posts: DataFrame, terms=("usa", "us", "america")) -> DataFrame:
    """Posts whose lower-cased title contains any term as a plain substring."""
    title = F.lower(F.col("title"))
    cond = F.lit(False)
    for t in terms:
        cond = cond | title.contains(t.lower())
    return latest_snapshot(posts).filter(F.coalesce(cond, F.lit(False))).select("id", "title",
                                                                                   "subreddit")


def text_corpus(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct texts of every snapshot: comment bodies and post title plus body."""
    post_text = F.when(F.col("content").isNull() | (F.col("content") == ""), F.col("title")) \
        .otherwise(F.concat_ws(" ", "title", "content"))
    texts = comments.select("content").unionByName(posts.select(post_text.alias("content")))
    return texts.filter(F.col("content").isNotNull()).distinct()


def version_history(snapshots: DataFrame, key: str = "id", order: str = "run_date") -> DataFrame:
    """One row per version of every post: a snapshot that differs from the one before it starts one.

    ``valid_to`` is the start of the next version (NULL for the last), and
    ``score_gained`` and ``comments_gained`` compare with the version before.
    Snapshots that were delivered again count once.
    """
    rest = [c for c in snapshots.columns if c not in (key, order)]
    state = F.struct(*rest)
    once = snapshots.groupBy(key, order).agg(F.min(state).alias("s"))
    by_date = Window.partitionBy(key).orderBy(order)
    before = F.lag("s").over(by_date)
    changed = once.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("s"))).where("_new")
    gained = lambda c: (F.col(f"s.{c}").cast("bigint") - F.lag(f"s.{c}").over(by_date))
    return changed.select(
        key, F.col(order).alias("valid_from"), F.lead(order).over(by_date).alias("valid_to"),
        *[F.col(f"s.{c}").alias(c) for c in rest],
        gained("score").alias("score_gained"), gained("commentCount").alias("comments_gained"))
