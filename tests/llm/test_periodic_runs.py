"""Periodic runs against a brute-force search, and the collapsed texts."""

import random

import numpy as np

from contrail.llm.periodic_runs import SuffixTree, find_runs, runs_of, summarise_runs


def brute(words):
    """All stretches whose smallest period fits at least four times, extended as far as it holds."""
    n, out = len(words), set()
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if length >= max(6, 4 * q) and not any(q % d == 0 and all(words[k] == words[k + d] for k in range(i, j + q - d))
                                                   for d in range(1, q)):
                out.add((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made(draw, letters):
    out = []
    for _ in range(draw.randint(0, 5)):
        unit = draw.choices(letters, k=draw.randint(1, 6))
        out += unit * draw.randint(1, 7) + unit[:draw.randint(0, len(unit))]
        out += draw.choices(letters, k=draw.randint(0, 6))
    return out


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for letters in ("a", "ab", "abc", "abcdefgh"):
        for _ in range(400):
            words = made(draw, letters)
            if words:
                assert [tuple(r) for r in runs_of(np.array([ord(w) for w in words])).tolist()] == brute(words), words


def test_suffixes_agree():
    draw = random.Random(2)
    for _ in range(100):
        word = [draw.randint(1, 3) for _ in range(draw.randint(2, 40))]
        tree = SuffixTree(word)
        assert sorted(range(len(word) + 1), key=lambda i: word[i:]) == np.argsort(tree.rank).tolist()
        a, b = (np.array(x) for x in zip(*[(i, j) for i in range(len(word)) for j in range(len(word)) if i != j]))
        common = lambda i, j: next((k for k in range(len(word) - max(i, j)) if word[i + k] != word[j + k]), len(word) - max(i, j))
        assert tree.agree(a, b).tolist() == [common(i, j) for i, j in zip(a, b)]


def test_texts(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "x " * 60000, " ".join(str(i % 5000) for i in range(40000)), "É é " * 9, "a b " * 9]
    texts += [draw.choice([" ", "\n", " \t "]).join(made(draw, ["le", "la", "été", "x"]) + made(draw, list("abcdefghijklmnop"))) for _ in range(500)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in find_runs(df).collect()}
    for i, t in enumerate(texts):
        words = [w.decode() for w in (t or "").encode().split()]
        runs = [tuple(r) for r in got[i].runs]
        if len(words) < 2000:
            assert runs == brute(words), t
        drop = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in drop) and got[i].n_words == len(words)
    assert got[4].runs == [(0, 60000, 1)] and got[5].runs == [(0, 40000, 5000)]
    rows = {r.doc_id: r for r in summarise_runs(find_runs(df, keep=["doc_id"])).collect()}
    for i, r in rows.items():
        runs = [tuple(x) for x in got[i].runs]
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == best and r.n_runs == len(runs)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert find_runs(df.limit(0)).count() == 0
