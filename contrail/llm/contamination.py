"""Benchmark decontamination with an FM-index per shard of training text.

The words of a shard (a slice of a partition, of bounded size) are indexed by
the Burrows-Wheeler transform of their sequence, held in a wavelet matrix. All
test phrases are searched backwards at once, occurrences are located through
sampled suffix positions, and the words they cover merge into removal spans.

A phrase is 10 consecutive words of a test item; an item of fewer words, but not
none, is one phrase. Words are runs of ASCII letters and digits and of all
characters beyond ASCII; A-Z equal a-z.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.texts import byte_values, hash_words, map_texts, text_bytes, word_spans
from contrail.sources.tables import table_path

PHRASE_WORDS = 10

# Bytes of test items that one pass over the documents searches for.
BLOCK_BYTES = 16 << 20

# Every so many-th word of a shard keeps its position in the index.
SAMPLE_EVERY = 8

IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[65:91] = IN_WORD[128:] = True
VALUES = byte_values(fold_case=True)


class Phrases:
    """Test phrases as rows of word numbers (from 1), grouped by their length."""

    def __init__(self, names: list[str], texts: list[str], size: int = PHRASE_WORDS) -> None:
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        starts, ends, firsts = word_spans(data, offsets, IN_WORD)
        words = hash_words(data, starts, ends, VALUES)
        self.names = names
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        found: dict[int, tuple[list, list]] = {}
        for item, (a, b) in enumerate(zip(firsts, firsts[1:])):
            length = min(size, b - a)
            if length:
                rows, items = found.setdefault(int(length), ([], []))
                rows += [numbers[i:i + length] + 1 for i in range(a, b - length + 1)]
                items += [item] * (b - a - length + 1)
        self.by_length = {}
        for length, (rows, items) in found.items():
            distinct, row = np.unique(np.array(rows), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([row.ravel(), np.array(items)], 1), axis=0)
            ends_at = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
            self.by_length[length] = (distinct, ends_at, pairs[:, 1])
        self.shortest = min(self.by_length, default=0)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    Zeros separate stretches of text; each sorts as a sign of its own, so a
    comparison ends with its stretch however often a text repeats.
    """
    n = len(symbols)
    zeros = symbols == 0
    rank = symbols + np.count_nonzero(zeros)
    rank[zeros] = np.arange(np.count_nonzero(zeros))
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Counts of any symbol before any position of a sequence, one bit of the symbols a level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(int(symbols.max(initial=0)).bit_length(), 1)
        self.ones, self.zeros = [], []
        for level in range(self.bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before the position ``at`` beside it."""
        start = np.zeros_like(at)
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            up = (symbol >> (self.bits - 1 - k)) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            at = np.where(up, zeros + ones[at], at - ones[at])
        return at - start


class ShardIndex:
    """An FM-index over a sequence of word numbers in which zeros separate the stretches."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.matrix = WaveletMatrix(self.last)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # The beginning of a stretch is always sampled: no walk leaves its stretch.
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.position = np.where(sampled, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the phrases that occur: their rows, and first and end row of the index."""
        rows = np.arange(len(phrases))
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[rows, column]
            known = symbol < len(self.smaller) - 1
            rows, low, high, symbol = rows[known], low[known], high[known], symbol[known]
            low = self.smaller[symbol] + self.matrix.rank(symbol, low)
            high = self.smaller[symbol] + self.matrix.rank(symbol, high)
            alive = low < high
            rows, low, high = rows[alive], low[alive], high[alive]
        return rows, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of index rows, each by walking back to a sampled one."""
        at, steps = rows.copy(), np.zeros_like(rows)
        while len(open_ := np.flatnonzero(self.position[at] < 0)):
            symbol = self.last[at[open_]]
            at[open_] = self.smaller[symbol] + self.matrix.rank(symbol, at[open_])
            steps[open_] += 1
        return self.position[at] + steps


def occurrences(words: np.ndarray, firsts: np.ndarray,
                phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard any phrase covers, and the (text, item) pairs found.

    Words of no phrase separate stretches, and stretches shorter than every
    phrase cannot hold one; neither enters the index.
    """
    covered = np.zeros(len(words), bool)
    nothing = np.zeros((0, 2), np.int64)
    if not len(words) or not phrases.by_length:
        return covered, nothing
    number = np.searchsorted(phrases.vocabulary, words)
    number[number == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[number] == words
    # Stretches of known words that stay within one text.
    breaks = np.zeros(len(words) + 1, bool)
    breaks[firsts] = True
    opens = known & (np.concatenate([[True], ~known[:-1]]) | breaks[:-1])
    closes = known & (np.concatenate([~known[1:], [True]]) | breaks[1:])
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long = end - start >= phrases.shortest
    start, length = start[long], (end - start)[long]
    if not len(start):
        return covered, nothing
    # Each stretch with a zero before it; ``source`` leads back to the words.
    slots = length + 1
    before = np.cumsum(slots) - slots
    source = np.arange(slots.sum()) + np.repeat(start - before - 1, slots)
    symbols = number[np.maximum(source, 0)] + 1
    symbols[before] = 0
    index = ShardIndex(symbols)
    edges, pairs = np.zeros(len(words) + 1, np.int64), [nothing]
    for size, (rows, ends_at, items) in phrases.by_length.items():
        hit, low, high = index.search(rows)
        counts = high - low
        each = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = source[index.locate(each)]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + size, -1)
        found = np.unique(np.stack([np.searchsorted(firsts, at, side="right") - 1,
                                    np.repeat(hit, counts)], 1), axis=0)
        wide = ends_at[found[:, 1] + 1] - ends_at[found[:, 1]]
        take = np.repeat(ends_at[found[:, 1]] - np.cumsum(wide) + wide, wide) + np.arange(wide.sum())
        pairs.append(np.stack([np.repeat(found[:, 0], wide), items[take]], 1))
    return np.cumsum(edges[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPAN),
          T.StructField("items", T.ArrayType(T.StringType()))]


def _scan(texts: pa.Array, phrases: Phrases) -> dict[str, list]:
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, IN_WORD)
    words = hash_words(data, starts, ends, VALUES)
    covered, pairs = occurrences(words, firsts, phrases)
    items: list[list] = [[] for _ in texts]
    for text, item in pairs:
        items[text].append(phrases.names[item])
    spans: list[list] = [[] for _ in texts]
    for text in np.unique(pairs[:, 0]):
        a, b = firsts[text], firsts[text + 1]
        change = np.flatnonzero(np.diff(np.concatenate([[0], covered[a:b].view(np.int8), [0]])))
        spans[text] = [{"start": int(s), "end": int(e)} for s, e in change.reshape(-1, 2)]
    return {"n_words": np.diff(firsts), "hit_spans": spans, "items": items}


def block_count(items: DataFrame, text: str, limit: int) -> int:
    """In how many blocks of about ``limit`` bytes the test items are searched for."""
    total = items.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    return total // limit + 1


def block(items: DataFrame, name: str, text: str, k: int, count: int) -> Phrases:
    """The phrases of the ``k``-th block of test items."""
    rows = items.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
                          for c, a in ((name, "name"), (text, "text"))])
    found = rows.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == k).collect()
    return Phrases([r["name"] for r in found], [r["text"] for r in found])


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text",
                  item_name: str = "item_id", item_text: str = "text",
                  keep: list[str] | None = None, limit: int = BLOCK_BYTES) -> DataFrame:
    """Add the passages of test items that each text holds to the columns ``keep`` (all).

    Adds ``n_words``, ``hit_spans`` (merged runs of covered words: first word and
    the word after the last, counted from 0) and ``items`` (names of the items
    found, sorted); columns of these names are replaced. NULL and empty texts
    have no words; items without words are never found; repeated items count
    once; an item without a name is named ''.

    Each block of items is one more narrow pass; nothing is shuffled.
    """
    names = [f.name for f in FIELDS]
    keep = [c for c in keep or docs.columns if c not in names]
    carries = text in keep and docs.schema[text].dataType == T.StringType()
    whole = text if carries else "_whole"
    out = docs.select(*keep, *([] if carries else [F.col(text).cast("string").alias(whole)]))
    count = block_count(items, item_text, limit)
    for k in range(count):
        phrases = block(items, item_name, item_text, k, count)
        made = [T.StructField(f"_{f.name}", f.dataType) for f in FIELDS]
        carried = [c for c in out.columns if c in keep or c in names or k < count - 1]
        out = map_texts(out, whole, made, lambda texts, p=phrases: {
            f"_{n}": v for n, v in _scan(texts, p).items()}, carried)
        spans, found = F.col("_hit_spans"), F.col("_items")
        if k:
            spans, found = _merged(F.concat("hit_spans", spans)), F.concat("items", found)
        out = out.select(*[c for c in carried if c not in names], F.col("_n_words").alias("n_words"),
                         spans.alias("hit_spans"), F.array_sort(F.array_distinct(found)).alias("items"))
    return out


def _merged(spans):
    """Sorted spans, with those that touch or overlap made one."""
    empty = F.array().cast(SPAN)

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] > last["end"], F.concat(done, F.array(span)))
                .otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))))

    return F.aggregate(F.array_sort(spans), empty, add)


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents with all found passages cut out of their texts; other columns stay."""
    rest = F.struct(*[c for c in docs.columns if c != text], F.lit(0).alias("_")).alias("row")
    rows = docs.select(rest, F.col(text).alias("text"))
    found = find_passages(rows, items)
    at = found.columns.index("text")

    def run(batches):
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("hit_spans").to_pylist())
            texts = pa.array([_without(t, s) if s else t for t, s in pairs], batch.column("text").type)
            yield batch.set_column(at, batch.schema.field("text"), texts)

    cut = found.mapInArrow(run, found.schema)
    return cut.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c)
                        for c in docs.columns])


def _without(text: str, spans: list[dict]) -> str:
    data = text.encode()
    starts, ends, _ = word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]), IN_WORD)
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:starts[span["start"]]])
        at = ends[span["end"] - 1]
    return b"".join([*kept, data[at:]]).decode()


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of the benchmark items, and of which."""
    found = find_passages(spark.read.parquet(table_path(folder, "documents")),
                          spark.read.parquet(table_path(folder, "benchmark")), keep=["doc_id"])
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
