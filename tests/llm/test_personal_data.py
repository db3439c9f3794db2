"""Personal data: the base spans against plain patterns. All addresses, numbers and keys here are made up."""

import random
import re
import time

from contrail.llm.personal_data import personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def brute(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if ((kind == "ip" and max(map(int, m.group().split("."))) > 255)
                    or (kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)))
                    or (kind == "phone" and not 9 <= len(digits) <= 15)):
                continue
            out.append((m.start(), rank, m.end(), kind))
    return sorted(out)


def test_base_spans_equal_plain_patterns(spark):
    draw = random.Random(6)
    bits = ["a@b.c", "x.y@m1.example.com", "@", "_", ".", "-", " ", "+1 (017) 555-7713", "97.51.17.173", "256.1.1.1", "1",
            "9807915762804490", "4111 1111 1111 1111", "00", "é", "漢", "😀", "\n", "+", "(", ")", "a", "%", "1.2.3.4.5.6.7.8"]
    texts = [None, "", "1" * 30000, "a" * 30000 + "@", "1." * 5000, "+1" + " " * 5000, "a@b.c" * 50]
    texts += ["".join(draw.choices(bits, k=draw.randint(1, 14))) for _ in range(600)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    got = {r.doc_id: [tuple(s) for s in r.base] for r in personal_spans(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute(t), t


def test_credentials_are_added_and_prose_is_not(spark):
    draw = random.Random(7)
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    rows = [(i, f'Some words é token = "{key()}" and more') for i in range(60)]
    rows += [(100 + i, f"see part-{i}-of-the-long-list of items, page {i}") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_spans(df).collect()}
    assert all(got[i] == [("secret", 22, 62)] for i in range(60))
    assert not any(got[100 + i] for i in range(60))
    assert personal_spans(df.limit(0)).count() == 0


def test_a_text_of_many_numbers_takes_seconds(spark):
    text = "4111 1111 1111 1111, é 127.0.0.1; " * 50_000
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begun = time.monotonic()
    base = personal_spans(df).select("base").first().base
    assert time.monotonic() - begun < 60
    assert [tuple(s)[:3] for s in (base[0], base[1], base[-1])] == [(0, 2, 19), (23, 1, 32), (len(text) - 34 + 23, 1, len(text) - 2)]
    assert len(base) == 100_000
