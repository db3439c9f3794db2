"""Main text of made-up pages, with furniture inside and outside the article."""

import random

import numpy as np

from contrail.llm.boosting import BoostedTrees
from contrail.llm.main_text import choose, extract_main_text, fit_extractor, main_text, parse_page

DRAW = random.Random(9)


def prose(n):
    return " ".join("".join(DRAW.choices("aeinrst", k=5)) for _ in range(n)).capitalize() + "."


def page(wrap="article", inner="", outer="", blocks=4):
    texts = [prose(DRAW.randint(1, 40)) for _ in range(blocks)]
    body = "".join(f"<p>{t}</p>\n" for t in texts)
    html = (f"<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style><script>a='</p>'</script></head><body>"
            f"<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav><div class='ad'>{prose(8)}</div>"
            f"<{wrap}>{body}{inner}</{wrap.split()[0]}>{outer}<footer>&copy; x</footer></body></html>")
    return html, " ".join(texts)


def test_pages(spark):
    rows = [(i, *page()) for i in range(60)]
    furniture = "".join([
        f"<section class='reader-comments'><p>{prose(20)}</p></section>", f"<aside><p>{prose(30)}</p></aside>",
        f"<form><p>{prose(9)}</p><button>Go</button></form>", f"<div id='cookieNotice'>{prose(12)}</div>"])
    for k, wrap in enumerate(["article", "div", "div class='text'", "main"]):
        rows.append((100 + k, *page(wrap, inner=furniture)))
        rows.append((200 + k, *page(wrap, outer=furniture)))
    html, text = page()
    rows += [(300, None, ""), (301, "", ""), (302, "a <b>b</b>c &amp; d\n&nbsp;e<br>f", "a bc & d e f"), (303, "<nav>x</nav>", ""),
             (304, html.replace("</p>", "").replace("</body></html>", ""), text), (0, *rows[0][1:])]
    df = spark.createDataFrame([(i, h, 0) for i, h, _ in rows], "page_id long, html string, main_text int")
    got = {r.page_id: r.main_text for r in extract_main_text(df, fit_extractor(df)).collect()}
    assert got == {i: t for i, _, t in rows}
    assert extract_main_text(df.limit(0), fit_extractor(df.limit(0))).count() == 0


def test_without_a_model_named_furniture_goes():
    html, text = page("div")
    assert main_text(html, None) == text


def test_long_and_broken_pages_take_linear_time():
    for html in ["<a title=\"" * 20000, "<!--" * 50000, "<div>" * 3000 + "x", "<p>x" * 20000, "<" * 100000, "&" * 100000]:
        parse_page(html)


def test_no_choice_keeps_a_node_below_a_dropped_one():
    nodes = [["body", -1], ["div", 0], ["p", 1], ["p", 0]]
    assert choose(nodes, np.array([1.0, -5.0, 2.0, 1.0])).tolist() == [True, False, False, True]
    assert choose(nodes, np.array([1.0, -1.0, 2.0, -1.0])).tolist() == [True, True, True, False]


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(1).random((4000, 4))
    labels = (x[:, 0] > 0.5) & (x[:, 1] > 0.3)
    assert ((BoostedTrees.fit(x[:3000], labels[:3000]).log_odds(x[3000:]) > 0) == labels[3000:]).mean() > 0.97


def test_only_hidden_elements_are_furniture():
    for shown in ["style='overflow: hidden'", "class='x hidden-xs'", "title='the hidden park'", "data-style='display:none'"]:
        assert main_text(f"<div {shown}><p>Text</p></div>", None) == "Text"
    for hidden in ["hidden", "id=a hidden=''", "style='color: red; display : none'", 'STYLE="display:none"']:
        assert main_text(f"<div {hidden}><p>Text</p></div><p>More</p>", None) == "More"


def test_skipped_elements_and_long_values_end_where_they_should():
    for html in ["<svg-icon></svg-icon>a<p>b</p>", "<svg width='1'/>a<p>b</p>", "<svg><path d='M0'/>x</svg>a<p>b</p>",
                 f"<div title='{'x > y ' * 2000}'>a<p>b</p></div>", f"<iframe srcdoc='<p>{'x' * 6000}</iframe>'>c</iframe>a<p>b</p>"]:
        assert main_text(html, None) == "a b"


def test_long_values_take_linear_time():
    for html in ["<a x=\">\" " * 50000, f"<a x='{'y' * 6000}>' " * 500, "<a x='" + "\">" * 100000]:
        parse_page(html)


def test_long_attributes_after_another_block():
    wide, many = f'<img alt="{"x" * 301}">', "<img " + " ".join(f'a{i}="1"' for i in range(20)) + ">"
    srcset = '<img srcset="' + ", ".join(f"/p/{i}.jpg {i}w" for i in range(90)) + '">'
    for tag in (wide, many, srcset, wide.replace("img", "div") + "</div>"):
        assert main_text(f"<p>a</p>{tag}<p>b</p><ul><li>c{tag}<li>d</ul>", None) == "a b c d"
