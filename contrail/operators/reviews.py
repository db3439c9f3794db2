"""Scraped airline reviews: de-duplication, carrier coding and dated documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.flights import is_cancelled, is_delayed
from contrail.operators.forum import DELETED, lookup

# Review-site airline slug -> carrier code.
REVIEW_CARRIERS = {
    "southwest-airlines": "WN",
    "american-airlines": "AA",
    "delta-air-lines": "DL",
    "hawaiian-airlines": "HA",
    "frontier-airlines": "F9",
}

REVIEW_KEY = ("airline", "username", "title", "publishedDate")


def parse_review_date(text: F.Column) -> F.Column:
    """'4th August 2023' -> timestamp; ordinal suffixes are dropped, failures give NULL."""
    plain = F.regexp_replace(text, r"(\d)(st|nd|rd|th)", "$1")
    return F.try_to_timestamp(plain, F.lit("d MMMM yyyy"))


def review_id(*cols: str) -> F.Column:
    """Lower-case hex MD5 of the natural key joined with '|', from the raw values."""
    return F.md5(F.concat_ws("|", *[F.col(c) for c in cols]))


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (airline, username, title, publishedDate), NULLs equal: the smallest review."""
    rest = [c for c in reviews.columns if c not in REVIEW_KEY and c != "review"]
    return (reviews.groupBy(*REVIEW_KEY)
            .agg(F.min(F.struct("review", *rest)).alias("r"))
            .select(*REVIEW_KEY, *[F.col(f"r.{c}").alias(c) for c in ["review"] + rest]))


def review_documents(reviews: DataFrame, slugs: dict[str, str] = REVIEW_CARRIERS) -> DataFrame:
    """Clean, de-duplicated and coded reviews as (id, date, content, Code, parts)."""
    df = dedup_reviews(reviews)
    df = df.withColumns({
        "title": F.when(F.col("title").isin("", DELETED), None).otherwise(F.col("title")),
        "review": F.when(F.col("review").isin("", DELETED), None).otherwise(F.col("review")),
        "Code": lookup(slugs, F.col("airline")),
    }).na.drop(how="any")
    ts = parse_review_date(F.col("publishedDate"))
    return (df.withColumn("_ts", ts).filter(F.col("_ts").isNotNull())
            .select(review_id(*REVIEW_KEY).alias("id"),
                    F.date_format("_ts", "yyyy-MM-dd HH:mm:ss").alias("date"),
                    F.concat_ws(" ", "title", "review").alias("content"), "Code",
                    F.array("title", "review").alias("parts")))


def rating_by_carrier(reviews: DataFrame, slugs: dict[str, str] = REVIEW_CARRIERS) -> DataFrame:
    """Per review-site airline and publication year: reviews, mean and exact median
    rating, and the shares of verified and recommending reviews.

    Repeated scrapes count once (as in ``dedup_reviews``); reviews without a
    readable date are left out.
    """
    df = dedup_reviews(reviews).withColumn("_ts", parse_review_date(F.col("publishedDate")))
    df = df.filter(F.col("_ts").isNotNull())
    recommends = F.coalesce(F.col("recommend") == "yes", F.lit(False))
    return (df.groupBy("airline", lookup(slugs, F.col("airline")).alias("Code"),
                       F.year("_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("rating").alias("mean_rating"),
                 F.median("rating").alias("median_rating"),
                 (F.count_if(F.coalesce(F.col("verified"), F.lit(False))) / F.count(F.lit(1)))
                 .alias("verified_share"),
                 (F.count_if(recommends) / F.count(F.lit(1))).alias("recommend_share"))
            .orderBy("airline", "year"))


def coded_ratings_by_year(reviews: DataFrame, slugs: dict[str, str] = REVIEW_CARRIERS) -> DataFrame:
    """Per carrier code and publication year: reviews, mean rating and recommend share.

    Repeated scrapes count once; reviews of airlines without a carrier code or
    without a readable date are left out, since they cannot be set beside flights.
    """
    df = dedup_reviews(reviews).withColumns({
        "Code": lookup(slugs, F.col("airline")),
        "_ts": parse_review_date(F.col("publishedDate"))})
    df = df.filter(F.col("Code").isNotNull() & F.col("_ts").isNotNull())
    recommends = F.coalesce(F.col("recommend") == "yes", F.lit(False))
    return (df.groupBy("Code", F.year("_ts").alias("Year"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("rating").alias("mean_rating"),
                 (F.count_if(recommends) / F.count(F.lit(1))).alias("recommend_share")))


def rating_vs_operations(ratings: DataFrame, flights: DataFrame) -> DataFrame:
    """Review ratings beside the delayed and cancelled shares of the same carrier and year.

    ``ratings`` comes from ``coded_ratings_by_year``. Flights are aggregated per
    (carrier, year) before the join, so only two small aggregates meet; a
    carrier-year seen on one side only keeps its row with NULLs for the other.
    """
    ops = (flights.filter(F.col("UniqueCarrier").isNotNull() & F.col("Date").isNotNull())
           .groupBy(F.col("UniqueCarrier").alias("Code"), F.year("Date").alias("Year"))
           .agg(F.count(F.lit(1)).alias("flights"),
                (F.count_if(is_delayed()) / F.count(F.lit(1))).alias("delayed_share"),
                (F.count_if(is_cancelled()) / F.count(F.lit(1))).alias("cancelled_share")))
    return (ratings.join(ops, ["Code", "Year"], "full")
            .select("Code", "Year", "reviews", "mean_rating", "recommend_share",
                    "flights", "delayed_share", "cancelled_share")
            .orderBy("Code", "Year"))
