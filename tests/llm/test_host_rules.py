"""Text measures against plain Python, and verdicts by host."""

import random
import re
from collections import Counter

from contrail.llm.host_rules import MEASURES, judge_by_host, measure


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count, hit = Counter(runs), set()
    for i, run in enumerate(runs):
        if count[run] > 1:
            hit |= {i, i + 1, i + 2}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measures_equal_plain_python(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a b c", "a b c a b c", "a a a a", "é 漢 #*\n\n x\n x\nx", "x " * 5000]
    texts += ["".join(draw.choices(["a", "b", "cd", "É", " ", " ", "\n", "\r", "\x0b", "$"], k=draw.randint(0, 120)))
              for _ in range(200)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r[m] for m in MEASURES) for r in measure(df).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_weak_rules_count_in_strict_hosts_only(spark):
    prose = lambda k: " ".join(f"word{k}x{i}" for i in range(80))
    signs = " ".join(["$$"] * 30)
    rows = [(i, "good", prose(i) + (" ## " * 5 if i == 0 else "")) for i in range(100)]
    rows += [(200 + i, "bad", prose(i) + (signs if i % 2 else "")) for i in range(100)]
    rows += [(400, None, prose(1)), (401, None, None), (0, "good", prose(0) + " ## " * 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = judge_by_host(df).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert len(got) == len(rows)
    assert all(kept[i] for i in range(100)) and kept[400] and not kept[401]
    assert all(kept[200 + i] == (i % 2 == 0) for i in range(100))
    assert judge_by_host(df.limit(0)).count() == 0
