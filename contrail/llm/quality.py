"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded as a vector of how its
characters follow each other and how often its words repeat. A gated attention
layer learns from document labels alone which passages matter, and the weighted
passage representation is scored. (Ilse, Tomczak and Welling, 2018.)
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.texts import (WHITE_SPACE, byte_values, hash_words, map_texts, text_bytes, word_spans)
from contrail.sources.tables import table_path

# Words of a passage.
PASSAGE_WORDS = 100

# Labelled documents that a model is fitted on at most; all their passages are used.
TRAINING_DOCUMENTS = 4000

# Kinds of characters: a byte's kind is the number of the group that holds it.
KINDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c", "\n",
         ".", ",;:", "!?", "\"'`", "()[]{}", "-_/\\", "#*$%&|<>=+~^@"]
KIND = np.full(256, len(KINDS) + 1, np.int64)
for _number, _group in enumerate(KINDS):
    KIND[[ord(c) for c in _group]] = _number
KIND[128:] = len(KINDS)
N_KINDS = len(KINDS) + 2
WIDTH = N_KINDS * N_KINDS + 3

# Characters at which a passage differs from the average one by half of what it shows.
DAMPING = 200

VALUES = byte_values(fold_case=True)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One vector per passage of the texts, and how many passages precede each text.

    Its last value, from 0 to 1, is the weight of what the others show: short
    passages say little. A text without words has one passage of zeros.
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, ~WHITE_SPACE)
    counts = np.maximum(-(-np.diff(firsts) // PASSAGE_WORDS), 1)
    before = np.concatenate([[0], np.cumsum(counts)])
    total = int(before[-1])
    out = np.zeros((total, WIDTH), np.float32)
    if not len(starts):
        return out, before
    place = np.arange(len(starts)) - np.repeat(firsts[:-1], np.diff(firsts))
    passage = np.repeat(before[:-1], np.diff(firsts)) + place // PASSAGE_WORDS
    # Neighbouring characters belong to the passage of the last word that began.
    word = np.zeros(len(data), np.int64)
    word[starts] = 1
    owner = passage[np.maximum(np.cumsum(word) - 1, 0)]
    kind = KIND[data]
    pairs = np.bincount(owner[1:] * N_KINDS ** 2 + kind[:-1] * N_KINDS + kind[1:],
                        minlength=total * N_KINDS ** 2).reshape(total, -1)
    letters = pairs.sum(1)
    out[:, :-3] = np.sqrt(pairs / np.maximum(letters, 1)[:, None])
    out[:, -1] = letters / (letters + DAMPING)
    # Share of words that a passage repeats, from itself and from the whole text so far.
    hashes = hash_words(data, starts, ends, VALUES)
    words = np.bincount(passage, minlength=total)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    for column, within in ((-3, passage), (-2, text)):
        order = np.lexsort((hashes, within))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(within[order]) != 0)
        out[:, column] = (words - np.bincount(passage[order[new]], minlength=total)) / np.maximum(words, 1)
    return out, before


class AttentionModel:
    """Gated attention over passages and a logistic score of the weighted passage."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: dict[str, np.ndarray]) -> None:
        self.mean, self.spread, self.weights = mean, spread, weights

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x[:, :-1] - self.mean) / self.spread, -4, 4) * x[:, -1:]

    def _forward(self, x: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        hidden = np.tanh(self._scaled(x) @ w["encode"] + w["bias"])
        seen, gate = np.tanh(hidden @ w["see"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        logit = (seen * gate) @ w["attend"]
        owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
        raised = np.exp(logit - np.maximum.reduceat(logit, before[:-1])[owner])
        share = raised / np.add.reduceat(raised, before[:-1])[owner]
        bag = np.add.reduceat(hidden * share[:, None], before[:-1])
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["offset"], -30, 30)))
        return {"hidden": hidden, "seen": seen, "gate": gate, "share": share, "owner": owner, "bag": bag, "score": score}

    def score(self, x: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self._forward(x, before)["score"]

    @classmethod
    def fit(cls, x: np.ndarray, before: np.ndarray, labels: np.ndarray, width: int = 16,
            epochs: int = 60, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Fit by Adam on the log loss over batches of documents."""
        draw = np.random.default_rng(0)
        start = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape)
        weights = {"encode": start(x.shape[1] - 1, width), "bias": np.zeros(width), "see": start(width, width),
                   "gate": start(width, width), "attend": start(width), "score": start(width), "offset": np.zeros(1)}
        model = cls(x[:, :-1].mean(0), x[:, :-1].std(0) + 0.01, weights)
        slow, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        step = 0
        bags = [np.arange(a, b) for a, b in zip(before, before[1:])]
        for _ in range(epochs):
            for some in np.array_split(draw.permutation(len(bags)), max(len(bags) // 64, 1)):
                rows = np.concatenate([bags[i] for i in some])
                edges = np.concatenate([[0], np.cumsum([len(bags[i]) for i in some])])
                step += 1
                for k, slope in model._slopes(x[rows], edges, labels[some]).items():
                    slope = slope + decay * weights[k]
                    slow[k] = 0.9 * slow[k] + 0.1 * slope
                    square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                    weights[k] -= rate * slow[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        model._centre(model.score(x, before), labels)
        return model

    def _centre(self, scores: np.ndarray, labels: np.ndarray) -> None:
        """Move the score one half to the cut with the fewest errors, in its widest gap."""
        order = np.argsort(scores)
        logits = np.log(scores[order] / (1 - scores[order]))
        good = labels[order] == 1
        errors = np.cumsum(good)[:-1] + np.cumsum(~good[::-1])[::-1][1:]
        if len(errors) and 0 < good.sum() < len(good):
            best = np.flatnonzero(errors == errors.min())
            cut = best[np.argmax(np.diff(logits)[best])]
            self.weights["offset"] = self.weights["offset"] - (logits[cut] + logits[cut + 1]) / 2

    def _slopes(self, x: np.ndarray, before: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss by each group of weights."""
        w, s = self.weights, self._forward(x, before)
        error = (s["score"] - labels) / len(labels)
        to_bag = error[s["owner"], None] * w["score"]
        gain = (s["hidden"] * to_bag).sum(1)
        mean = np.add.reduceat(gain * s["share"], before[:-1])[s["owner"]]
        to_logit = (s["share"] * (gain - mean))[:, None]
        to_seen = to_logit * w["attend"] * s["gate"] * (1 - s["seen"] ** 2)
        to_gate = to_logit * w["attend"] * s["seen"] * s["gate"] * (1 - s["gate"])
        to_hidden = s["share"][:, None] * to_bag + to_seen @ w["see"].T + to_gate @ w["gate"].T
        to_hidden *= 1 - s["hidden"] ** 2
        return {"encode": self._scaled(x).T @ to_hidden, "bias": to_hidden.sum(0),
                "see": s["hidden"].T @ to_seen, "gate": s["hidden"].T @ to_gate,
                "attend": (s["seen"] * s["gate"] * to_logit).sum(0), "score": s["bag"].T @ error,
                "offset": error.sum(keepdims=True)}


def fit_quality(docs: DataFrame, labels: DataFrame, name: str = "doc_id", text: str = "text",
                label: str = "quality", most: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Fit a model on at most ``most`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1, and ids without a document, are left out. Returns
    None if no labelled document is left.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy(name).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(name), name).limit(most))
    rows = docs.select(name, text).join(F.broadcast(chosen), name).select("_label", text)
    fields = [T.StructField("passages", T.ArrayType(T.BinaryType()))]

    def work(texts: pa.Array) -> dict[str, list]:
        x, before = encode_passages(texts)
        return {"passages": [[row.tobytes() for row in x[a:b]] for a, b in zip(before, before[1:])]}

    found = map_texts(rows, text, fields, work, ["_label"]).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["_label"], r["passages"]))
    x = np.frombuffer(b"".join(p for r in found for p in r["passages"]), np.float32).reshape(-1, WIDTH)
    before = np.concatenate([[0], np.cumsum([len(r["passages"]) for r in found])])
    return AttentionModel.fit(x, before, np.array([r["_label"] for r in found]))


def score_quality(docs: DataFrame, model: AttentionModel | None, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score``: how likely a text is a good one, from 0 to 1, over all its passages.

    NULL and empty texts are scored as one empty passage. Without a model every
    text scores 1, so that nothing is rejected for lack of labels.
    """
    def work(texts: pa.Array) -> dict[str, object]:
        return {"score": model.score(*encode_passages(texts)) if model else np.ones(len(texts))}

    return map_texts(docs, text, [T.StructField("score", T.DoubleType())], work, keep)


def held_out(name: str):
    """Whether a document's label is kept for testing: a third of the ids, by checksum."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % 3 == 1


def keep_good(docs: DataFrame, labels: DataFrame, name: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that score at least one half; all columns stay."""
    model = fit_quality(docs, labels.where(~held_out(name)), name, text)
    rest = F.struct(*[c for c in docs.columns if c != text], F.lit(0).alias("_")).alias("row")
    scored = score_quality(docs.select(rest, F.col(text).alias("text")), model)
    return scored.where("score >= 0.5").select(*[
        F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels outside the held-out third."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = fit_quality(docs, labels.where(~held_out("doc_id")))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
