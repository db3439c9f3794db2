"""Document-level text jobs: chunks, tokens, stems and TF-IDF.

TF-IDF is computed as relational aggregates rather than a driver-side
matrix: term counts come from exploding tokens and aggregating by term, the
vocabulary is a top-k of that aggregate (its size is the ``max_features``
parameter, so it is safe to broadcast), and document weights are one
aggregation by (document, term) plus a per-document norm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import chunk_text, normalize_tokens, stem_join, with_bigrams, word_tokens

DOC_KEY = ("kind", "id")


def text_chunks(docs: DataFrame, limit: int = 5000) -> DataFrame:
    """One row per chunk of every document; chunk_no counts from 0."""
    return docs.select(*DOC_KEY, F.posexplode(chunk_text(F.col("content"), limit))
                       .alias("chunk_no", "chunk")).withColumn("chunk_no", F.col("chunk_no").cast("int"))


def tokens(docs: DataFrame, stop_words=None) -> DataFrame:
    """(kind, id, tokens): normalised tokens of every document."""
    args = {} if stop_words is None else {"stop_words": stop_words}
    return docs.select(*DOC_KEY, normalize_tokens(F.col("content"), **args).alias("tokens"))


def stemmed(docs: DataFrame, stop_words=None) -> DataFrame:
    """(kind, id, content): stemmed tokens joined by single spaces."""
    return tokens(docs, stop_words).select(*DOC_KEY, stem_join(F.col("tokens")).alias("content"))


def _terms(docs: DataFrame, key=DOC_KEY) -> DataFrame:
    return docs.select(*key, F.explode(with_bigrams(word_tokens(F.col("content")))).alias("term"))


def tfidf_vocabulary(docs: DataFrame, max_features: int = 50, key=DOC_KEY) -> DataFrame:
    """The ``max_features`` most frequent unigrams and bigrams, with document counts and idf.

    idf = ln((1 + N) / (1 + doc_count)) + 1, N counting every document.
    """
    n_docs = docs.count()
    per_doc = _terms(docs, key).groupBy(*key, "term").agg(F.count(F.lit(1)).alias("tf"))
    counts = per_doc.groupBy("term").agg(F.sum("tf").alias("term_count"),
                                         F.count(F.lit(1)).alias("doc_count"))
    top = counts.orderBy(F.desc("term_count"), F.asc("term")).limit(max_features)
    return top.select("term", "term_count", "doc_count",
                      (F.log((1.0 + n_docs) / (1 + F.col("doc_count"))) + 1).alias("idf"))


def tfidf_weights(docs: DataFrame, vocabulary: DataFrame, key=DOC_KEY) -> DataFrame:
    """L2-normalised tf * idf of every vocabulary term in every document (weights above 0)."""
    vocab = F.broadcast(vocabulary.select("term", "idf"))
    raw = (_terms(docs, key).join(vocab, "term", "inner")
           .groupBy(*key, "term").agg((F.count(F.lit(1)) * F.first("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*key)))
    return (raw.withColumn("weight", F.col("raw") / norm)
            .filter(F.col("weight") > 0).select(*key, "term", "weight"))
