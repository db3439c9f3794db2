"""Byte-pair encoding: against an independent encoder, and exact round trips."""

import hashlib
import random

import tiktoken

from contrail.llm.byte_pairs import (SPLIT, Encoder, Prefixes, Vocabulary, decode_ids, encode_texts,
                                     ranks_path, round_trips)

VOCABULARY = Vocabulary.read(ranks_path())
OTHER = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=VOCABULARY.ranks, special_tokens={})
ODD = [None, "", " ", "a" * 2000, "\n \t x", "it's", "漢字かな", "x" + " " * 900, "<|endoftext|>", "ñ" * 333, "é1²½"]


def test_equals_another_encoder_on_random_texts():
    draw, coder = random.Random(1), Encoder(VOCABULARY)
    for _ in range(3000):
        text = "".join(draw.choices("ab  aaa\n\té漢字'sre .,!!!zéññ😀ther", k=draw.randint(0, 30)))
        assert coder.encode(text) == OTHER.encode_ordinary(text)


def test_appends_and_edits_are_exact():
    draw, tokens = random.Random(2), list(VOCABULARY.ranks)[:3000]
    for _ in range(300):
        data, more = (b"".join(draw.choices(tokens, k=4)) for _ in range(2))
        held = Prefixes(VOCABULARY, data)
        held.append(more)
        assert held.ids() == Prefixes(VOCABULARY, data + more).ids()
        start = draw.randint(0, len(data))
        held.replace(start, start + 2, b"the")
        whole = (data + more)[:start] + b"the" + (data + more)[start + 2:]
        assert held.ids() == [VOCABULARY.ranks[p] for p in VOCABULARY.merge(whole)]


def test_digests_and_columns(spark):
    rows = list(enumerate(ODD)) + [(3, ODD[3])]
    df = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, n_tokens string")
    got = sorted(tuple(r) for r in round_trips(df, keep=["doc_id"]).collect())
    expected = []
    for i, text in rows:
        ids = OTHER.encode_ordinary(text or "")
        expected.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(expected)
    assert round_trips(df).columns == ["doc_id", "text", "n_tokens", "ids_sha256", "decoded_sha256"]
    back = decode_ids(encode_texts(df)).collect()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in back)
    assert encode_texts(df.limit(0)).count() == 0
