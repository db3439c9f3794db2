"""Secrets in texts: plain patterns, and a character convolutional network for what they miss.

Assigned credentials, cloud access keys and long hexadecimal strings are found by
their patterns. Every other run of key-like characters is a candidate. A small
convolutional network reads its characters and those around it; it is trained on
labelled findings, its scores are turned into probabilities on findings held out,
and its thresholds are the highest ones that still find the wanted share of these.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.texts import map_texts, text_bytes, word_spans
from contrail.session import cut_lineage
from contrail.sources.tables import table_path

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
# Where a text may hold these: every place, also those that another one overlaps.
KEYWORD = re.compile(rb"(?=password|passwd|secret|token|api_?key)", re.I)
PREFIX = re.compile(rb"(?=AKIA)")
SHORTEST = {"assign": 6, "access": 20, "hex": 24}

# The shortest run of key-like characters that is a candidate.
CANDIDATE_LENGTH = 16


def _holding(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


HEX = _holding(b"0123456789abcdef")
KEY_LIKE = _holding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")

# Bytes before and after a candidate that the network reads.
BEFORE, AFTER = 24, 8

# The network: characters that a filter spans, and filters.
SPAN, FILTERS = 5, 24

# The fewest different findings of each label that a model is fitted on.
FEWEST = 20
EPOCHS, BATCH, RATE = 6, 64, 0.01

# Findings, and bytes of them, that one group learns from between two averages of all groups.
GROUP_FINDINGS, GROUP_BYTES = 4000, 1 << 25

# Findings of up to so many characters go through the network together.
TOGETHER = 400

# Weights are summed up as whole numbers of this part, so that their order does not matter.
FINE = 1 << 24

# Steps per unit in which the scores of held-out findings are counted, and the largest score.
STEPS, LARGEST = 256, 30

# The share of held-out secrets that a threshold must find.
RECALL = 0.98

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("rank", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())]))
CANDIDATES = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("label", T.IntegerType()),
    T.StructField("shown", T.BinaryType()), T.StructField("lead", T.IntegerType()), T.StructField("length", T.IntegerType())]))


def _matches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text number, then first and last byte (exclusive) and kind of every match of the plain patterns."""
    starts, ends, _ = word_spans(data, offsets, HEX)
    long = ends - starts >= SHORTEST["hex"]
    yield from ((int(s), int(e), 2) for s, e in zip(starts[long], ends[long]))
    whole = data.tobytes()
    for rank, sign, pattern in ((0, KEYWORD, ASSIGN), (1, PREFIX, ACCESS)):
        signs = np.fromiter((m.start() for m in sign.finditer(whole)), np.int64)
        for i in np.unique(np.searchsorted(offsets, signs, side="right") - 1):
            at = int(offsets[i])
            for m in pattern.finditer(whole[at:int(offsets[i + 1])]):
                found = m.group(m.lastindex or 0)
                if len(found) >= SHORTEST[KINDS[rank]]:
                    yield at + m.start(), at + m.end(), rank


def scan(texts: pa.Array) -> dict[str, list]:
    """For each text, the spans of the plain patterns and all candidates, in code points.

    A candidate's label is 1 where a plain pattern matches any of it.
    """
    data, offsets = text_bytes(texts)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base, more = [[] for _ in texts], [[] for _ in texts]
    covered = np.zeros(len(data) + 1, np.int64)
    for start, end, rank in _matches(data, offsets):
        i = int(np.searchsorted(offsets, start, side="right")) - 1
        first = points[offsets[i]]
        base[i].append({"start": int(points[start] - first), "rank": rank, "end": int(points[end] - first), "kind": KINDS[rank]})
        covered[start] += 1
        covered[end] -= 1
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    starts, ends, _ = word_spans(data, offsets, KEY_LIKE)
    long = ends - starts >= CANDIDATE_LENGTH
    for start, end in zip(starts[long].tolist(), ends[long].tolist()):
        i = int(np.searchsorted(offsets, start, side="right")) - 1
        first, a, b = points[offsets[i]], max(start - BEFORE, int(offsets[i])), min(end + AFTER, int(offsets[i + 1]))
        more[i].append({"start": int(points[start] - first), "end": int(points[end] - first),
                        "label": int(inside[end] > inside[start]), "shown": data[a:b].tobytes(),
                        "lead": start - a, "length": end - start})
    return {"base": [sorted(b, key=lambda s: (s["start"], s["rank"])) for b in base], "found": more}


def codes(shown: bytes, lead: int, length: int, alone: bool = False) -> np.ndarray:
    """The network's input: a character inside a finding differs from the same one around it.

    ``alone`` hides what stands around the finding.
    """
    out = np.minimum(np.frombuffer(shown, np.uint8), 127).astype(np.int64)
    if alone:
        out[:lead] = out[lead + length:] = 0
    out[lead:lead + length] += 128
    return np.concatenate([out, np.zeros(SPAN - 1, np.int64)])


def announced(shown: bytes, lead: int) -> bool:
    """Whether a finding stands behind a colon or equals sign."""
    return shown[:lead].rstrip(b" \"'").endswith((b":", b"="))


@dataclass
class Scanner:
    """Weights of each character in each place of a filter, of the filters, and the thresholds."""
    taps: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: tuple[float, float] = (1.0, 1.0)

    def strongest(self, row: np.ndarray, step: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of every filter along one finding and its place, in pieces of bounded size."""
        best, place = np.zeros(FILTERS), np.zeros(FILTERS, np.int64)
        n = len(row) - SPAN + 1
        for a in range(0, n, step):
            b = min(a + step, n)
            answers = sum(self.taps[k][row[a + k:b + k]] for k in range(SPAN)) + self.shift
            at = answers.argmax(axis=0)
            top = answers[at, np.arange(FILTERS)]
            place = np.where(top > best, at + a, place)
            best = np.maximum(best, top)
        return best, place

    def strongest_of_each(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The same for each of several findings, all but the long ones at once."""
        best, place = np.zeros((len(rows), FILTERS)), np.zeros((len(rows), FILTERS), np.int64)
        short = [i for i, r in enumerate(rows) if len(r) <= TOGETHER]
        for i in set(range(len(rows))).difference(short):
            best[i], place[i] = self.strongest(rows[i])
        if short:
            sizes = np.array([len(rows[i]) - SPAN + 1 for i in short])
            width = sizes.max()
            x = np.zeros((len(short), width + SPAN - 1), np.int64)
            for line, i in zip(x, short):
                line[:len(rows[i])] = rows[i]
            answers = sum(self.taps[k][x[:, k:k + width]] for k in range(SPAN)) + self.shift
            answers[np.arange(width) >= sizes[:, None]] = 0
            at = answers.argmax(axis=1)
            best[short], place[short] = np.maximum(np.take_along_axis(answers, at[:, None], axis=1)[:, 0], 0), np.minimum(at, sizes[:, None] - 1)
        return best, place

    def logits(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        return np.array([self.strongest(r)[0] for r in rows]).reshape(-1, FILTERS) @ self.weights + self.bias

    def chances(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.logits(rows) + self.scale[1], -30, 30)))

    def accepts(self, shown: bytes, lead: int, length: int) -> bool:
        """Whether a finding is a secret, by itself or together with what stands around it."""
        whole, alone = self.chances([codes(shown, lead, length), codes(shown, lead, length, alone=True)])
        return whole >= self.thresholds[0 if announced(shown, lead) else 1] or alone >= self.thresholds[1]


def _scanner(values: np.ndarray) -> Scanner:
    """The network whose weights lie one after the other in ``values``, which it shares."""
    taps, shift, weights, bias = np.split(values, np.cumsum([SPAN * 256 * FILTERS, FILTERS, FILTERS]))
    return Scanner(taps.reshape(SPAN, 256, FILTERS), shift, weights, float(bias[0]))


def _learn(values: np.ndarray, rows: list[tuple], views: tuple[bool, ...], worth: dict[int, float],
           draw: np.random.Generator) -> np.ndarray:
    """Weights after one pass of stochastic gradients (Adam) of the log loss over ``rows``."""
    values, mean, square = values.copy(), np.zeros_like(values), np.zeros_like(values)
    order = draw.permutation(len(rows) * len(views))
    for step, at in enumerate(range(0, len(order), BATCH), 1):
        model, picked = _scanner(values), [(*rows[i // len(views)], views[i % len(views)]) for i in order[at:at + BATCH]]
        read = [codes(shown, lead, length, alone) for shown, lead, length, _, alone in picked]
        labels = np.array([p[3] for p in picked])
        top, place = model.strongest_of_each(read)
        chance = 1 / (1 + np.exp(-np.clip(top @ model.weights + model.bias, -30, 30)))
        slope = (chance - labels) * np.array([worth[label] for label in labels]) / len(picked)
        back = slope[:, None] * model.weights * (top > 0)
        # The characters that each filter answered to, and where their weights are.
        answered = np.stack([r[p[:, None] + np.arange(SPAN)] for r, p in zip(read, place)])
        taps = (np.arange(SPAN) * 256 + answered) * FILTERS + np.arange(FILTERS)[:, None]
        grown = np.concatenate([np.bincount(taps.ravel(), np.repeat(back.ravel(), SPAN), SPAN * 256 * FILTERS),
                                back.sum(axis=0), slope @ top, [slope.sum()]])
        mean += 0.1 * (grown - mean)
        square += 0.001 * (grown * grown - square)
        values -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return values


def _train(findings: DataFrame, groups: int, views: tuple[bool, ...], seed: int) -> Scanner:
    """Learn from all findings, both labels weighing the same.

    In every pass each ``part`` (0 to ``groups`` - 1) of the findings starts from the same weights and goes
    its own way; the average of all parts, by their findings, starts the next pass.
    ``views`` says whether a finding is read alone, with its surroundings, or both.
    """
    counts = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    worth = {label: 0.5 * sum(counts.values()) / n for label, n in counts.items()}
    draw = np.random.default_rng(seed)
    values = np.concatenate([draw.normal(0, 0.1, SPAN * 256 * FILTERS), np.zeros(FILTERS), draw.normal(0, 0.3, FILTERS), [0.0]])

    def one_pass(values: np.ndarray, turn: int):
        def learned(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["key", "lead", "length"])
            rows = list(zip(part["shown"], part["lead"], part["length"], part["label"]))
            after = _learn(values, rows, views, worth, np.random.default_rng([seed, turn, int(part["part"].iloc[0])]))
            return pd.DataFrame({"values": [np.rint(after * FINE).astype(np.int64).tobytes()], "findings": [len(rows)]})
        return learned

    for turn in range(EPOCHS):
        parts = findings.repartition(groups, "part").groupBy("part").applyInPandas(one_pass(values, turn), "values binary, findings long")
        total, n = (parts.rdd.map(lambda r: (np.frombuffer(r["values"], np.int64) * r["findings"], r["findings"]))
                    .treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1])))
        values = total / n / FINE
    return _scanner(values)


def _calibrate(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt's method, by Newton steps)."""
    yes, no = counts[labels == 1].sum(), counts[labels == 0].sum()
    wanted = np.where(labels == 1, (yes + 1) / (yes + 2), 1 / (no + 2))
    x, out = np.stack([scores, np.ones(len(scores))], axis=1), np.array([0.1, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, x.T @ (counts * (p - wanted)))
        out = out - move * min(1.0, 5 / np.abs(move).max()) if np.abs(move).max() > 1e-9 else out
    return float(out[0]), float(out[1])


def _like_secrets(model: Scanner):
    """Whether a finding looks like a secret by its own characters."""
    @F.pandas_udf("boolean")
    def alike(shown: pd.Series, lead: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series(model.logits(codes(*r, alone=True) for r in zip(shown, lead, length)) >= 0)
    return alike("shown", "lead", "length")


def _score_counts(findings: DataFrame, model: Scanner) -> pd.DataFrame:
    """How many findings have each ``score``, by ``label`` and whether they are ``bare``, read both ways.

    Scores are rounded down to steps, so the table stays small however many findings there are.
    """
    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for alone in (False, True):
                logits = model.logits(codes(*r, alone=alone) for r in zip(f["shown"], f["lead"], f["length"]))
                yield pd.DataFrame({"label": f["label"], "bare": [alone or not announced(*r) for r in zip(f["shown"], f["lead"])],
                                    "score": np.floor(np.clip(logits, -LARGEST, LARGEST) * STEPS) / STEPS})

    return (findings.mapInPandas(scored, "label int, bare boolean, score double")
            .groupBy("label", "bare", "score").count().toPandas().sort_values(["score", "label", "bare"]))


def fit_scanner(findings: DataFrame, complete: bool = True, seed: int = 5) -> Scanner | None:
    """Train on rows of ``shown`` (a finding with its surroundings), ``lead``, ``length`` and ``label``.

    All findings count, repeated ones once, and give the same model whatever the
    layout; a third of them is held out for the probabilities and thresholds. None
    where a label has too few findings.

    Labels are ``complete`` when 0 means "no secret". When it only means "not known as
    one", findings of label 0 whose own characters look like a secret's are left out.
    """
    known = cut_lineage(findings.filter(F.col("shown").isNotNull()).groupBy("shown", "lead", "length")
                        .agg(F.max("label").cast("int").alias("label")).withColumn("key", F.xxhash64("shown", "lead", "length")))
    enough = lambda rows: rows.filter("label in (0, 1)").groupBy("label").count().filter(F.col("count") >= FEWEST).count() == 2
    if not enough(known):
        return None
    size = known.agg(F.count(F.lit(1)).alias("findings"), F.sum(F.length("shown")).alias("bytes")).first()
    parts = 1 + max(size["findings"] // GROUP_FINDINGS, size["bytes"] // GROUP_BYTES)
    dealt = lambda n, purpose: F.pmod(F.xxhash64("key", F.lit(purpose)), F.lit(n)).cast("int")
    known = known.withColumn("part", dealt(parts, "part"))
    if not complete:
        # Each half is judged by what the other one teaches.
        first, second = (_like_secrets(_train(known.filter(dealt(2, "half") == half), parts, (True,), seed)) for half in (1, 0))
        known = cut_lineage(known.filter((F.col("label") == 1) | ~F.when(dealt(2, "half") == 0, first).otherwise(second)))
        if not enough(known):
            return None
    held = dealt(3, "held") == 0
    model = _train(known.filter(~held), parts, (False, True), seed)
    counted = _score_counts(known.filter(held), model)
    model.scale = _calibrate(*(counted[c].to_numpy() for c in ("score", "label", "count")))

    def threshold(bare: bool) -> float:
        real = counted[(counted["label"] == 1) & (counted["bare"] == bare)]
        if real.empty:
            return 1.0
        chances = 1 / (1 + np.exp(-np.clip(model.scale[0] * real["score"].to_numpy() + model.scale[1], -30, 30)))
        order = np.argsort(chances, kind="stable")
        upto = np.cumsum(real["count"].to_numpy()[order])
        return float(chances[order][np.searchsorted(upto, int((1 - RECALL) * upto[-1]), side="right")])

    model.thresholds = threshold(False), threshold(True)
    return model


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 model: Scanner | None = None) -> DataFrame:
    """Add ``base`` and ``spans`` to the columns ``keep`` (all but the text); such columns are replaced.

    Both are arrays of start, rank, end and kind in code points, end exclusive, by
    start. ``spans`` holds the base spans and the candidates that the network takes
    for secrets. Without a ``model``, one is trained on the findings of these texts,
    labelled by the plain patterns; where these are too few, nothing is added.
    NULL and empty texts have no spans.
    """
    names = [c for c in (keep if keep is not None else [c for c in docs.columns if c != text])
             if c not in ("base", "spans", "found")]
    found = cut_lineage(map_texts(docs, text, [T.StructField("base", SPANS), T.StructField("found", CANDIDATES)], scan, keep=names))
    if model is None:
        model = fit_scanner(found.select(F.explode("found").alias("f")).select("f.*"), complete=False)
    if model is None:
        return found.select(*names, "base", F.col("base").alias("spans"))
    return found.select(*names, "base", F.array_sort(F.concat("base", _judge(model)("found"))).alias("spans"))


def _judge(model: Scanner):
    @F.pandas_udf(SPANS)
    def added(found):
        def secrets(candidates) -> list[dict]:
            new = [c for c in candidates if not c["label"]]
            return [{"start": c["start"], "rank": len(KINDS), "end": c["end"], "kind": "secret"}
                    for c in new if model.accepts(c["shown"], c["lead"], c["length"])]
        return found.map(secrets)
    return added


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = find_secrets(spark.read.parquet(table_path(folder, "documents")), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
