"""Customer feedback: comment threads, and forum activity beside daily disruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import flights as fl
from contrail.operators import threads
from contrail.operators.forum import FORUM_CARRIERS
from contrail.plans.text_jobs import forum_documents
from contrail.schemas import INPUT_SCHEMAS
from contrail.session import cut_lineage, scratch_path
from contrail.sources.files import read_json_arrays, write_json_arrays
from contrail.sources.tables import read_table

# Days that a day's feedback is counted over, itself included.
FOLLOWING_DAYS = 7

# Forums whose posts and comments are kept as files.
LANDED_FORUMS = ("SouthwestAirlines", "Southwest_Airlines", "AmericanAir", "DeltaAirlines", "HawaiianAirlines", "frontierairlines")


def comment_threads(spark: SparkSession, root: str) -> DataFrame:
    return threads.comment_threads(read_table(spark, root, "comments"))


def daily_disruption_vs_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier with a forum and day: flights, cancellations and delays beside posts and comments.

    Both sides are counted per day before they meet. ``documents_7d`` counts the
    documents of the day and the six days after it.
    """
    cancelled, delayed = fl.is_cancelled(), fl.is_delayed()
    flights = (fl.canonical_flights(spark, root)
               .where(F.col("Date").isNotNull() & F.col("UniqueCarrier").isin(*sorted(set(FORUM_CARRIERS.values()))))
               .groupBy(F.col("UniqueCarrier").alias("Code"), F.col("Date").alias("day"))
               .agg(F.count("*").alias("flights"), F.count_if(cancelled).alias("cancelled"),
                    F.count_if(delayed).alias("delayed"), F.count_if(cancelled | delayed).alias("disrupted")))
    documents = (forum_documents(spark, root).where("date is not null")
                 .groupBy("Code", F.to_date("date").alias("day"))
                 .agg(F.count_if(F.col("kind") == "post").alias("posts"),
                      F.count_if(F.col("kind") == "comment").alias("comments")))
    back = F.explode(F.sequence(F.date_sub("day", FOLLOWING_DAYS - 1), F.col("day"))).alias("day")
    following = (documents.select("Code", (F.col("posts") + F.col("comments")).alias("n"), back)
                 .groupBy("Code", "day").agg(F.sum("n").alias("documents_7d")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("flights", "cancelled", "delayed")]
    return flights.join(documents, ["Code", "day"], "full").join(following, ["Code", "day"], "left").select(
        "Code", "day", *counts, (F.col("disrupted") / F.col("flights")).alias("disrupted_share"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("posts", "comments", "documents_7d")])


def land_forum_snapshots_job(spark: SparkSession, input_root: str, output_path: str,
                             forums: tuple[str, ...] = LANDED_FORUMS) -> DataFrame:
    """Write each collector run's posts and comments as JSON array files and report what they hold.

    Posts are those of ``forums``; comments those under these posts but the
    moderation bot's. A run without such posts has files with empty arrays.
    """
    posts, comments = read_table(spark, input_root, "posts"), read_table(spark, input_root, "comments")
    runs = cut_lineage(posts.select("run_date").distinct())
    posts = posts.where(F.col("subreddit").isin(*forums))
    under = posts.select("run_date", F.col("id").alias("post_id")).distinct()
    comments = comments.where("username <> 'AutoModerator'").join(under, ["run_date", "post_id"], "left_semi")
    reports = []
    for kind, records in (("posts", posts), ("comments", comments)):
        path = f"{output_path.rstrip('/')}/{kind}"
        write_json_arrays(records.select(INPUT_SCHEMAS[kind].fieldNames()), runs, ["run_date"], path)
        files, found = read_json_arrays(spark, path, INPUT_SCHEMAS[kind])
        held = found.groupBy("run_date").agg(F.count("*").alias("n"), F.sum(F.length("content")).alias("size"))
        reports.append(files.join(held, "run_date", "left").select(
            F.lit(kind).alias("kind"), F.col("run_date").cast("date").alias("run_date"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("size", F.lit(0)).cast("bigint").alias("characters")))
    return reports[0].unionByName(reports[1])


def land_forum_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return land_forum_snapshots_job(spark, root, scratch_path(spark, "forum_files"))
