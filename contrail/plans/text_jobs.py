"""Forum, review and text-preparation jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import forum, reviews, text
from contrail.session import cut_lineage
from contrail.sources.tables import read_table


def _posts(spark, root):
    return read_table(spark, root, "posts")


def coded_posts(spark: SparkSession, root: str) -> DataFrame:
    return forum.coded_posts(_posts(spark, root))


def coded_comments(spark: SparkSession, root: str) -> DataFrame:
    return forum.coded_comments(read_table(spark, root, "comments"), coded_posts(spark, root))


def forum_documents(spark: SparkSession, root: str) -> DataFrame:
    posts = coded_posts(spark, root)
    comments = forum.coded_comments(read_table(spark, root, "comments"), posts)
    return forum.forum_documents(posts, comments).drop("parts")


def review_documents(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_documents(read_table(spark, root, "reviews")).drop("parts")


def document_parts(spark: SparkSession, root: str) -> DataFrame:
    """The separate texts of every document, as (kind, id, parts)."""
    posts = coded_posts(spark, root)
    comments = forum.coded_comments(read_table(spark, root, "comments"), posts)
    reviewed = reviews.review_documents(read_table(spark, root, "reviews")).withColumn("kind", F.lit("review"))
    return forum.forum_documents(posts, comments).select("kind", "id", "parts").unionByName(
        reviewed.select("kind", "id", "parts"))


def all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Forum documents (kind 'post' or 'comment') and review documents (kind 'review')."""
    reviews_docs = review_documents(spark, root).select(
        F.lit("review").alias("kind"), "id", F.col("date").try_cast("timestamp_ntz").alias("date"),
        "content", "Code")
    return forum_documents(spark, root).unionByName(reviews_docs)


def recent_posts(spark: SparkSession, root: str, end: str = "2024-01-07 23:59:59") -> DataFrame:
    return forum.recent_posts(_posts(spark, root), end)


def oldest_posts(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return forum.oldest_posts(_posts(spark, root), k)


def keyword_search(spark: SparkSession, root: str, terms=("usa", "us", "america")) -> DataFrame:
    return forum.keyword_search(_posts(spark, root), terms)


def forum_text_corpus(spark: SparkSession, root: str) -> DataFrame:
    return forum.text_corpus(_posts(spark, root), read_table(spark, root, "comments"))


def text_chunks(spark: SparkSession, root: str, limit: int = 5000) -> DataFrame:
    return text.text_chunks(all_documents(spark, root), limit)


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    return text.tokens(all_documents(spark, root))


def stemmed_documents(spark: SparkSession, root: str) -> DataFrame:
    return text.stemmed(all_documents(spark, root))


def tfidf_vocabulary(spark: SparkSession, root: str, max_features: int = 50) -> DataFrame:
    return text.tfidf_vocabulary(stemmed_documents(spark, root), max_features)


def tfidf_weights(spark: SparkSession, root: str, max_features: int = 50) -> DataFrame:
    docs = cut_lineage(stemmed_documents(spark, root))
    return text.tfidf_weights(docs, text.tfidf_vocabulary(docs, max_features))


def review_rating_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return reviews.rating_by_carrier(read_table(spark, root, "reviews"))
