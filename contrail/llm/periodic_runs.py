"""Periodic runs of words: passages that repeat themselves four times or more.

A run is a stretch of words with a period that no neighbouring word extends. All
runs of a text are found by comparing suffixes: a suffix tree of its words and one
of their reversal (Ukkonen, 1995) answer in constant time how far two places agree
to the right and to the left, over the tour of the leaves. Every run starts a
period with a Lyndon root, the stretch up to the next smaller or greater suffix, so
these roots, extended both ways, are all the candidates there are. (Bannai and
others, 2017.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.texts import BASE, WHITE_SPACE, byte_values, hash_words, map_texts, mix, text_bytes, word_spans

# A run has this many words at least, and this many periods.
SHORTEST = 6
PERIODS = 4

VALUES = byte_values(fold_case=False)
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "length", "period")]))


class SuffixTree:
    """How far any two suffixes of a sequence of numbers from 1 on agree.

    ``rank`` orders the suffixes; a suffix that begins another one comes first.
    """

    def __init__(self, word: list[int]):
        n = len(word) + 1
        leaves, depths = self._leaves([*word, 0], max(word, default=0) + 1)
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        # Between two leaves, the tour's highest node is their common ancestor.
        self.tour = [np.array(depths, np.int32)]
        while 2 << (len(self.tour) - 1) <= n:
            last, reach = self.tour[-1], 1 << (len(self.tour) - 1)
            self.tour.append(np.minimum(last[:-reach], last[reach:]))

    @staticmethod
    def _leaves(word: list[int], symbols: int) -> tuple[list[int], list[int]]:
        """Suffixes in the order of the tree's leaves, with the depth of the fork before each."""
        n = len(word)
        starts, ends, links, edges = [0], [0], [0], {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(word):
            waiting += 1
            inner = 0
            while waiting:
                if not length:
                    edge = i
                key = node * symbols + word[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    ends.append(n)
                    links.append(0)
                    links[inner] = node if inner else 0
                    inner = 0
                else:
                    at = starts[child]
                    if length >= ends[child] - at:
                        length -= ends[child] - at
                        edge += ends[child] - at
                        node = child
                        continue
                    if word[at + length] == symbol:
                        length += 1
                        links[inner] = node if inner else 0
                        break
                    fork = len(starts)
                    edges[key] = fork
                    edges[fork * symbols + symbol] = fork + 1
                    edges[fork * symbols + word[at + length]] = child
                    starts += (at, i)
                    ends += (at + length, n)
                    links += (0, 0)
                    starts[child] = at + length
                    links[inner] = fork if inner else 0
                    inner = fork
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        begins = np.searchsorted(keys[order], np.arange(len(starts) + 1) * symbols).tolist()
        leaves, depths, forked = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, fork = stack.pop()
            if fork >= 0:
                forked = fork
            if ends[node] == n:
                leaves.append(starts[node] - above)
                depths.append(forked)
                continue
            depth = above + ends[node] - starts[node]
            a, b = begins[node], begins[node + 1]
            for k in range(b - 1, a, -1):
                stack.append((children[k], depth, depth))
            stack.append((children[a], depth, -1))
        return leaves, depths

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the longest common beginning of the suffixes at ``a`` and ``b`` (never equal)."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            table = self.tour[k]
            out[here] = np.minimum(table[low[here]], table[high[here] - (1 << int(k))])
        return out


def _roots(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where Lyndon roots begin and end: at each place, up to the next smaller and the next greater suffix."""
    values, found = rank.tolist(), []
    for sign in (1, -1):
        stack = []
        for i, r in enumerate(values):
            r *= sign
            while stack and stack[-1][0] > r:
                found.append((stack.pop()[1], i))
            stack.append((r, i))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def runs_of(word: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbers, as rows of start, length and period by start and period."""
    word = (np.unique(word, return_inverse=True)[1] + 1).tolist()
    n, none = len(word), np.zeros((0, 3), np.int64)
    tree = SuffixTree(word)
    starts, others = _roots(tree.rank[:n])
    period = others - starts
    near = period * PERIODS <= n
    starts, others, period = starts[near], others[near], period[near]
    right = tree.agree(starts, others)
    # The first root of a run has more than all but two of its periods to its right.
    far = right > (PERIODS - 2) * period
    starts, others, period, right = starts[far], others[far], period[far], right[far]
    if not len(starts):
        return none
    left = SuffixTree(word[::-1]).agree(n - starts, n - others)
    rows = np.stack([starts - left, others + right - starts + left, period], axis=1)
    rows = np.unique(rows[rows[:, 1] >= np.maximum(SHORTEST, PERIODS * rows[:, 2])], axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _stretches(words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of words that hold every run: in them, each word recurs as often as a run needs.

    Words that are too rare within their stretch cannot lie in a run and split it.
    """
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.arange(len(words))
    while len(at):
        opens = np.ones(len(at), bool)
        opens[1:] = (np.diff(at) > 1) | (np.diff(text[at]) > 0)
        stretch = np.cumsum(opens)
        _, place, counts = np.unique(mix(words[at] + stretch.astype(np.uint64) * np.uint64(BASE)),
                                     return_inverse=True, return_counts=True)
        stay = (counts[place] >= PERIODS) & (np.bincount(stretch)[stretch] >= SHORTEST)
        if stay.sum() > 0.99 * len(at):
            edges = np.append(np.flatnonzero(opens), len(at))
            yield from ((int(at[a]), int(at[b - 1]) + 1) for a, b in zip(edges[:-1], edges[1:]) if b - a >= SHORTEST)
            return
        at = at[stay]


def _collapse(text: bytes, runs: list[dict]) -> bytes:
    """The words outside runs and the first period of each run, with one space between."""
    words = text.split()
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for r in runs:
            drop[r["start"] + r["period"]] += 1
            drop[r["start"] + r["length"]] -= 1
        words = [w for w, d in zip(words, np.cumsum(drop)) if not d]
    return b" ".join(words)


def scan(texts: pa.Array) -> dict[str, list]:
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, ~WHITE_SPACE)
    words = hash_words(data, starts, ends, VALUES)
    runs = [[] for _ in texts]
    for a, b in _stretches(words, firsts):
        i = int(np.searchsorted(firsts, a, side="right")) - 1
        first = a - int(firsts[i])
        runs[i] += [{"start": first + s, "length": n, "period": p} for s, n, p in runs_of(words[a:b]).tolist()]
    whole = data.tobytes()
    return {"n_words": np.diff(firsts), "runs": runs,
            "collapsed": [_collapse(whole[a:b], r) for a, b, r in zip(offsets[:-1], offsets[1:], runs)]}


def find_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to the columns ``keep`` (all by default); such columns are replaced.

    Words are what white space separates, numbered from 0. ``runs`` has start,
    length and period of every run by start, then period. ``collapsed`` is the text
    with each run cut to its first period. NULL and empty texts have no words.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    return map_texts(docs, text, fields, scan, keep=keep)


def summarise_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the run of the greatest exponent, and digests of all runs and of the collapsed text."""
    # Runs come by start and period, so the first of equal exponents stays; fractions are compared exactly.
    better = lambda a, b: b["length"].cast("long") * a["period"] > a["length"].cast("long") * b["period"]
    top = F.aggregate("runs", F.col("runs")[0], lambda a, b: F.when(better(a, b), b).otherwise(a))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("_top", F.when(F.size("runs") > 0, top))
    return found.select(
        *[c for c in found.columns if c not in ("runs", "collapsed", "n_words", "_top")],
        F.size("runs").cast("long").alias("n_runs"), *[F.col(f"_top.{c}").cast("long").alias(c) for c in ("start", "length", "period")],
        F.expr("1000L * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
