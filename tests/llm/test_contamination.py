"""Passages of test items in documents, against a brute-force search."""

import random
import re

import pytest

from contrail.llm.contamination import find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    own, covered, found = words(text), set(), set()
    for name, item in items:
        phrase = words(item)
        size = min(10, len(phrase))
        for i in range(len(phrase) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == phrase[i:i + size]:
                    covered |= set(range(at, at + size))
                    found.add(str(name) if name is not None else "")
    return len(own), len(covered), sorted(found)


@pytest.mark.parametrize("limit", [1 << 24, 200])
def test_equals_brute_force(spark, limit):
    draw = random.Random(3)
    lexicon = ["the", "of", "a", "Éa", "x1", "漢字", "And", "no"]
    items = [(i, " ".join(draw.choices(lexicon, k=n))) for i, n in enumerate([0, 1, 3, 9, 10, 11, 25, 40])]
    items += [(3, items[3][1]), (None, "only here"), (20, None), (21, items[7][1])]
    items = [i for i in items if len(words(i[1])) != 1]
    docs = [(1, None), (2, ""), (3, "!?"), (4, items[6][1].upper()), (4, "Only, HERE")]
    docs += [(10 + k, " - ".join(draw.choices(lexicon, k=60)) + ". " + draw.choice(items)[1].__str__())
             for k in range(30)]
    docs += [(90, "the " * 3000 + (items[5][1] + " ") * 40)]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                          spark.createDataFrame(items, "item_id long, text string"), limit=limit)
    got = sorted((r.doc_id, r.text or "", r.n_words, sum(s.end - s.start for s in r.hit_spans), r["items"])
                 for r in found.collect())
    assert got == sorted((d, t or "", *brute(t, items)) for d, t in docs)


def test_removal_keeps_the_rest_and_all_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Été, before. {passage.upper()}! After", "x"), (2, "clean", None), (3, None, "y")],
                                 "doc_id long, text string, items string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert [tuple(r) for r in remove_passages(docs, items).orderBy("doc_id").collect()] == [
        (1, "Été, before. ! After", "x"), (2, "clean", None), (3, None, "y")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, items).first().n_words == 3
    assert find_passages(docs.limit(0), items).count() == 0
