"""Join of documents by n-gram Jaccard similarity, with Bayesian candidate pruning.

Documents are compared as sets of their runs of five words. Candidates share a
band of MinHash values. Of a candidate pair, the MinHash values are compared a
few at a time; the pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance. The rest is verified
exactly on the full sets.

Equal word sequences are joined first and stand for one text from then on, and
texts that are candidates of each other are compared in blocks: a pair of blocks
is one task's work, so neither a large group of copies nor one of near copies
meets in one task, and no pair is ever written out.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.components import connected_components
from contrail.llm.texts import (BASE, WHITE_SPACE, byte_values, hash_words, map_texts, mix, shingles,
                                text_bytes, word_spans)
from contrail.session import cut_lineage, small_side
from contrail.sources.tables import table_path

WORDS = 5
THRESHOLD = 0.8

# A pair at the threshold shares none of the bands with probability (1 - 0.8^5)^32 = 3e-6.
BANDS, ROWS = 32, 5
TOLERANCE = 1e-6

# MinHash values compared at a time.
STEP = 32

# Texts in a block of a group of candidates.
BLOCK = 256

VALUES = byte_values(fold_case=False)
FACTORS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
FACTORS[0] |= 1


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and shingle hashes of all texts, each with its counts before each text."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, ~WHITE_SPACE)
    words = hash_words(data, starts, ends, VALUES)
    return words, firsts, *shingles(words, firsts, WORDS)


def signatures(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each text that has shingles."""
    starts = before[:-1][np.diff(before) > 0]
    out = np.zeros((len(starts), FACTORS.shape[1]), np.uint32)
    if len(starts):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k, (factor, more) in enumerate(FACTORS.T):
            out[:, k] = np.minimum.reduceat(short * factor + more, starts)
    return out


def _fingerprint(texts: pa.Array) -> dict[str, object]:
    words, firsts, hashes, before = _sets(texts)
    filled = np.diff(before) > 0
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(firsts[:-1], np.diff(firsts)).astype(np.uint64)
    keys = np.zeros((2, len(texts)), np.uint64)
    rows = signatures(hashes, before).astype(np.uint64).reshape(-1, BANDS, ROWS)
    bands = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        bands = mix(bands * np.uint64(BASE) + rows[:, :, k])
    if len(rows):
        for k in range(2):
            each = mix(words ^ mix(place * np.uint64(2) + np.uint64(k)))
            keys[k, filled] = np.add.reduceat(each, firsts[:-1][filled])
    lists = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    return {"key_a": pa.array(keys[0].view(np.int64), mask=~filled),
            "key_b": pa.array(keys[1].view(np.int64), mask=~filled),
            "bands": pa.ListArray.from_arrays(pa.array(lists), pa.array(bands.ravel().view(np.int64)))}


def _details(texts: pa.Array) -> dict[str, object]:
    _, _, hashes, before = _sets(texts)
    rows = iter(signatures(hashes, before))
    parts = [np.unique(hashes[a:b]) for a, b in zip(before, before[1:])]
    return {"signature": [next(rows).tobytes() if len(p) else b"" for p in parts],
            "shingles": [p.tobytes() for p in parts]}


def fewest_matches(threshold: float, tolerance: float, values: int = BANDS * ROWS) -> dict[int, int]:
    """After n compared values: the matches below which a pair is dropped.

    With a flat prior, the posterior probability of a similarity of at least t
    after m matches of n is that of at most m successes in n + 1 draws of chance t.
    """
    out = {}
    for n in range(STEP, values + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def similar_pairs(signature: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  threshold: float, fewest: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Of the candidate pairs (``left`` ascending), those that reach the threshold."""
    matches = np.zeros(len(left), np.int64)
    for n, least in fewest.items():
        part = signature[:, n - STEP:n]
        matches += (part[left] == part[right]).sum(1)
        alive = matches >= least
        left, right, matches = left[alive], right[alive], matches[alive]
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    own = [numbers[a:b] for a, b in zip(edges, edges[1:])]
    marked = np.zeros(len(numbers) + 1, np.int64)
    common = np.zeros(len(left), np.int64)
    for one in np.unique(left):
        a, b = np.searchsorted(left, [one, one + 1])
        marked[own[one]] = 1
        starts = np.concatenate([[0], np.cumsum(sizes[right[a:b]])[:-1]])
        common[a:b] = np.add.reduceat(marked[np.concatenate([own[j] for j in right[a:b]])], starts)
        marked[own[one]] = 0
    reached = common >= threshold * (sizes[left] + sizes[right] - common) - 1e-9
    return left[reached], right[reached]


def _lowest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The lowest row linked to each row, over any number of links."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def similarity_classes(docs: DataFrame, name: str = "doc_id", text: str = "text",
                       threshold: float = THRESHOLD) -> DataFrame:
    """Classes of documents whose sets of five-word runs are similar, directly or over others.

    Returns one row per document: its id (under its own name), ``class_id`` (the
    smallest id of its class), ``n_links`` (other documents it is similar to,
    copies included) and ``text_id`` (the smallest id with the same words).

    Words are separated by white space; a text of fewer than five words is one
    run. A text without words (or NULL) is similar to none, its own copies
    included. Ids are bigint; rows with one id share its class, and a row
    without an id has no class and is not linked.
    """
    fields = [T.StructField("key_a", T.LongType()), T.StructField("key_b", T.LongType()),
              T.StructField("bands", T.ArrayType(T.LongType()))]
    rows = docs.select(F.col(name).cast("long").alias("id"), F.col(text).alias("text"))
    prints = cut_lineage(map_texts(rows, "text", fields, _fingerprint, ["id"]))
    texts = cut_lineage(prints.where("id is not null and key_a is not null").groupBy("key_a", "key_b")
                        .agg(F.min("id").alias("node"), F.count("*").alias("copies"),
                             F.first("bands").alias("bands")))
    groups = _candidates(texts)
    fewest = fewest_matches(threshold, TOLERANCE)

    held = rows.join(small_side(groups), rows.id == groups.node).drop("id")
    details = [T.StructField("signature", T.BinaryType()), T.StructField("shingles", T.BinaryType())]
    held = map_texts(held, "text", details, _details, ["node", "copies", "grp", "blocks"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (held.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, copies, mine = (table.column(c).to_numpy() for c in ("node", "copies", "own"))
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32)
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        left, right = np.triu_indices(len(node), 1)
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            left, right = (x[mine[left] != mine[right]] for x in (left, right))
        left, right = similar_pairs(signature.reshape(len(node), -1), sets, left, right, threshold, fewest)
        links = (np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node)))
        return pa.table({"node": node, "links": links.astype(np.int64),
                         "linked": node[_lowest(len(node), left, right)]})

    found = cut_lineage(dealt.drop("other", "blocks").groupBy("grp", "low", "high")
                        .applyInArrow(compare, "node long, links long, linked long"))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (texts.drop("bands").join(links, "node", "left").join(classes, "node", "left")
             .select("key_a", "key_b", "node", F.coalesce("component", "node").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    keyed = prints.drop("bands").withColumn("key_a", F.when(F.col("id").isNotNull(), F.col("key_a")))
    return keyed.join(known, ["key_a", "key_b"], "left").select(
        F.col("id").alias(name), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("node", "id").alias("text_id"))


def _candidates(texts: DataFrame) -> DataFrame:
    """Groups of texts that share bands, directly or over others, and their number of blocks."""
    bands = texts.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("top")).where("a < top")
    links = bands.join(shared, "band").select("a", F.col("node").alias("b")).distinct()
    found = connected_components(links)
    members = found.union(found.select("component", "component").distinct())
    sizes = found.groupBy("component").agg(F.count("*").alias("n"))
    return cut_lineage(members.join(sizes, "component").join(texts.select("node", "copies"), "node").select(
        "node", "copies", F.col("component").alias("grp"),
        F.floor(F.col("n") / BLOCK + 1).cast("long").alias("blocks")))


def one_of_each_class(docs: DataFrame, name: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those similar to one of a smaller id; all columns stay.

    Rows that share an id stay or go together.
    """
    classes = similarity_classes(docs, name, text)
    gone = cut_lineage(classes.where(F.col(name) != F.col("class_id")).select(name).distinct())
    return docs.join(small_side(gone), name, "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return similarity_classes(spark.read.parquet(table_path(folder, "documents")))
