"""Similarity classes against a brute-force comparison of all pairs."""

import random

import contrail.llm.near_duplicates as near
from contrail.llm.components import connected_components


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute(docs):
    sets = {d: grams(t) for d, t in docs}
    links = {d: {e for e in sets if e != d and sets[d] and sets[e]
                 and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])} for d in sets}
    classes = {}
    for d in sorted(sets):
        if d not in classes:
            open_ = [d]
            while open_:
                e = open_.pop()
                if e not in classes:
                    classes[e] = d
                    open_ += links[e]
    return sorted((d, classes[d], len(links[d])) for d in sets)


def corpus(near_copies):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeé", k=4))
    docs = [None, "", " \n", "one", "one", "one two three four five six", "one two three four five  six"]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(5, 200))]
        for _ in range(near_copies):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = word()
            docs.append(" ".join(copy))
    return list(enumerate(docs))


def test_equals_brute_force(spark):
    docs = corpus(8)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = near.similarity_classes(df)
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got.collect()) == brute(docs)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 7)
    docs = corpus(20)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = near.similarity_classes(df)
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got.collect()) == brute(docs)


def test_one_of_each_stays_with_its_columns(spark):
    text = "a b c d e f g h i j"
    rows = [(3, text, "x"), (1, text, None), (2, "other words here", "y"), (None, text, "z"), (2, "other words here", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = near.one_of_each_class(df)
    assert kept.columns == df.columns
    assert sorted(kept.collect(), key=str) == sorted(df.where("doc_id is null or doc_id < 3").collect(), key=str)
    assert near.one_of_each_class(df.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7), (None, 1)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 1 for i in range(2, 41)}, 60: 50}
