"""From landed documents to token ids for training, in five stages.

Each stage takes (session, documents, folder of landed tables) and works on all
that the stage before it kept. Stages are written as Parquet under the session's
checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.byte_pairs import encode_texts
from contrail.llm.contamination import remove_passages
from contrail.llm.line_templates import drop_boilerplate
from contrail.llm.near_duplicates import one_of_each_class
from contrail.llm.quality import keep_good
from contrail.session import scratch_path
from contrail.sources.tables import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` set to the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(table_path(folder, "labels")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across them."""
    return _measured(drop_boilerplate(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return one_of_each_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    return _measured(remove_passages(docs, spark.read.parquet(table_path(folder, "benchmark"))))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with where it comes from."""
    tokens = encode_texts(docs, keep=["doc_id", "lang", "source"])
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("byte-pair encoding", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
