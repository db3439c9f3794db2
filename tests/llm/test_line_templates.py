"""Boilerplate lines: dropped where they recur across documents, copies left alone."""

import random

from contrail.llm.line_templates import drop_boilerplate


def test_recurring_templates_go_and_the_rest_stays(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefg", k=6))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    notice = lambda: f"Printed on day {draw.randint(1, 999)} of the year"
    changing = lambda: f"this page was last changed by {word()} and is kept for all readers of the site"
    passage = prose(60)
    rows, expected = [], {}
    for i in range(40):
        own = [prose(20), "", prose(12)]
        lines = own[:1] + [notice()] * (i % 2) + own[1:2] + [changing()] * (i % 3 == 0) + own[2:] + [passage] * (i % 4 == 0)
        rows.append((i, "\n".join(lines)))
        expected[i] = "\n".join(own)
    copy = "\n".join(prose(15) for _ in range(6))
    rows += [(100 + i, copy) for i in range(20)]
    for i in range(20):
        rows.append((200 + i, "\n".join([*copy.split("\n")[:5], prose(9)])))
    rows += [(300, None), (301, ""), (302, "\n\n"), (303, "Yes."), (304, "Yes."), (0, rows[0][1])]
    rows += [(400 + i, "1 2 3 4 5 6\n" + prose(20)) for i in range(10)]
    expected |= {i: t for i, t in rows if i >= 100}
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_lines string").repartition(3)
    got = drop_boilerplate(df)
    assert got.columns == df.columns
    found = [(r.doc_id, r.text) for r in got.collect()]
    assert len(found) == len(rows) and dict(found) == expected
    counted = {r.doc_id: (r.n_lines, r.n_dropped) for r in drop_boilerplate(df, counts=True).collect()}
    assert counted[0] == (5, 2) and counted[300] == (0, 0)
    assert drop_boilerplate(df.limit(0)).count() == 0


def words(draw, n):
    return " ".join("".join(draw.choices("abcdefg", k=6)) for _ in range(n)) + "."


def test_all_lines_of_a_shared_footer_go(spark):
    draw = random.Random(3)
    footer = ["Find more stories like this one at", "our site https://example.org/stories/about-this-collection now and then",
              "or write to the editors of the collection"]
    own = [[words(draw, 20), words(draw, 15)] for _ in range(12)]
    df = spark.createDataFrame([(i, "\n".join(o + footer)) for i, o in enumerate(own)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_boilerplate(df).collect()} == {i: "\n".join(o) for i, o in enumerate(own)}


def test_copies_do_not_hide_a_line_of_unrelated_texts(spark):
    draw = random.Random(4)
    notice, often = "This text is free for all readers to use.", "Back to the top of this page"
    own = [words(draw, 25) for _ in range(20)]
    copied = [words(draw, 15) for _ in range(8)]
    rows = [(i, t, [notice, often]) for i, t in enumerate(own)]
    for i in range(150):
        lines = list(copied)
        lines[i % 8] = lines[i % 8].replace(" ", f" {words(draw, 1)} ", 1)
        rows.append((100 + i, "\n".join(lines), [notice]))
    rows.append((300, words(draw, 30), [often] * 500))
    df = spark.createDataFrame([(i, "\n".join([t, *more])) for i, t, more in rows], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_boilerplate(df).collect()} == {i: t for i, t, _ in rows}


def test_short_lines_and_lines_without_spaces(spark):
    draw = random.Random(5)
    signs = lambda n: "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(n)) + "。"
    passage = "本站所有文章均可在2024年以后免费阅读和转载，但请注明出处。"
    rows = [(i, words(draw, 20), ["All rights reserved."] + ["Yes."] * (i < 20)) for i in range(50)]
    rows += [(100 + i, signs(40), [passage]) for i in range(8)]
    expected = {i: "\n".join([t, *(x for x in more if x == "Yes.")]) for i, t, more in rows}
    df = spark.createDataFrame([(i, "\n".join([t, *more])) for i, t, more in rows], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_boilerplate(df).collect()} == expected
