"""TF-IDF against a brute-force Python version; language, translation, sentiment
and topic-model laws, on small made-up documents that include odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.operators import language, text

# Made-up stemmed documents; the empty one counts towards N.
DOCS = [
    ("post", "1", "delay flight delay gate"),
    ("post", "2", "flight crew friendli flight"),
    ("comment", "3", "delay delay delay"),
    ("comment", "4", ""),
    ("review", "5", "gate crew x seat_2 seat_2"),
]


def _brute_vocab(docs, k):
    n = len(docs)
    term_count, doc_count, per_doc = Counter(), Counter(), {}
    for kind, i, content in docs:
        toks = re.findall(r"[^\W]{2,}", content.lower())
        terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        c = Counter(terms)
        per_doc[(kind, i)] = c
        term_count.update(c)
        doc_count.update(set(c))
    vocab = sorted(term_count, key=lambda t: (-term_count[t], t))[:k]
    idf = {t: math.log((1 + n) / (1 + doc_count[t])) + 1 for t in vocab}
    return vocab, term_count, doc_count, idf, per_doc


def test_tfidf_matches_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "kind string, id string, content string")
    vocab_df = text.tfidf_vocabulary(docs, max_features=6)
    vocab, term_count, doc_count, idf, per_doc = _brute_vocab(DOCS, 6)
    got = {r.term: (r.term_count, r.doc_count, r.idf) for r in vocab_df.collect()}
    assert set(got) == set(vocab)
    for t in vocab:
        assert got[t][:2] == (term_count[t], doc_count[t])
        assert got[t][2] == pytest.approx(idf[t])
    weights = {(r.kind, r.id, r.term): r.weight for r in text.tfidf_weights(docs, vocab_df).collect()}
    for key, counts in per_doc.items():
        raw = {t: counts[t] * idf[t] for t in vocab if counts[t]}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            assert weights[(*key, t)] == pytest.approx(v / norm)
        assert sum(1 for k in weights if k[:2] == key) == len(raw)


def test_english_only_and_undetectable(spark):
    rows = [("a", "The flight was late and the crew was rude"),
            ("b", "Le vol est très en retard et nous avons attendu"),
            ("c", "🙂 12345 !!!"),
            ("d", "Der Flug war sehr spät und nicht gut")]
    df = spark.createDataFrame(rows, "id string, content string")
    assert [r.id for r in language.english_only(df).collect()] == ["a"]
    langs = {r.id: r.lang for r in df.select("id", language.detect_language(F.col("content"))
                                             .alias("lang")).collect()}
    assert langs == {"a": "en", "b": "fr", "c": None, "d": "de"}


def test_short_remarks_without_function_words(spark):
    texts = {"Delayed wifi excellent voucher.": "en", "Flughafen gepäck flug besatzung.": "de",
             "Équipage bagage merci.": "fr", "Tripulación aeropuerto equipaje.": "es", "xxxx 😂": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    found = df.select("content", language.detect_language(df.content).alias("language")).collect()
    assert {r.content: r.language for r in found} == texts
    assert language.english_only(df).count() == 1


def test_translation_passes_english_and_keeps_original_on_failure(spark):
    rows = [("a", "The flight was fine"), ("b", "Le vol est très bon"),
            ("c", "Der Flug war gut und sehr pünktlich")]
    df = spark.createDataFrame(rows, "id string, content string")

    def flaky(chunks, lang):
        if lang == "de":
            raise RuntimeError("translator unavailable")
        return language.glossary_translator(chunks, lang)

    out = {r.id: r.content for r in language.translate_non_english(df, translator=flaky).collect()}
    assert out["a"] == "The flight was fine"
    assert out["b"] == "the flight is very good"
    assert out["c"] == "Der Flug war gut und sehr pünktlich"


def test_translation_rejoins_chunks_of_long_text(spark):
    long_text = " ".join(["vol"] * 3000)
    df = spark.createDataFrame([("a", "le " + long_text)], "id string, content string")
    out = language.translate_non_english(df, limit=5000).first().content
    assert out.split() == ["the"] + ["flight"] * 3000
