"""Main text of web pages by boosted trees over DOM nodes.

A page is read into a tree of its block elements. Each is described by how dense
its text and links are, what its tag and attribute words say, how deep it lies
and how it compares with its siblings. Boosted trees give the odds that a node
holds main text. Choosing for all nodes at once, no node is kept below one that
is dropped.

The trees learn from the pages themselves: where authors mark the article with an
element or role of its own, the nodes with text inside it are main text and all
others are not. That mark is never a feature, so it is not needed afterwards.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.boosting import BoostedTrees
from contrail.llm.texts import map_texts
from contrail.sources.tables import table_path

# Pages that the trees are fitted on at most.
TRAINING_PAGES = 1000

# Many or long quoted values are left to the second form of a tag, whose end is looked up.
_ATTRIBUTES = r"""([^>"']*+(?:(?:"[^"]{0,300}+"|'[^']{0,300}+')[^>"']{0,300}+){0,12}+)>"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*){_ATTRIBUTES}|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S | re.I)
# Elements whose content is not text of the page, with what ends them.
SKIPPED = {t: re.compile(rf"</{t}(?:\s[^>]*|/)?>", re.I) for t in
           "script style noscript template textarea select svg iframe title object".split()}
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAMING = {"class", "id", "role", "aria-label", "itemprop"}
NOT_SHOWN = re.compile(r"""(?:^|[;"'])\s*display\s*:\s*none\b""", re.I)

# Elements within a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math meter output "
             "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends an open one of the same kind when it begins.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}} | {
    t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                      "nav ol pre section table ul".split()}
# Elements that no unclosed paragraph or item inside them can end.
BOUNDS = set("article aside body div footer form header main nav ol section table ul dl blockquote".split())

FURNITURE = set("nav aside footer header form button menu dialog fieldset head".split())
# Words of attributes that name parts of a page beside its main text.
FURNITURE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert author-box banner breadcrumb breadcrumbs byline comment "
    "comments consent contentinfo cookie cookies copyright dialog discussion disqus footer form gdpr header login masthead "
    "menu menubar message modal nav navbar navigation navigator newsletter notice notices notification overlay pager "
    "pagination popup privacy promo promoted promotion recommended related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription tags toc toolbar topbar warning widget".split())
ARTICLE_WORDS = {"main", "article", "articlebody"}
LINES = set("p h1 h2 h3 h4 h5 h6 li td th dt dd pre blockquote figcaption".split())

ROOT, PARENT, FLAG, ARTICLE, LINKED, SIZE, SIGNS, LINE = range(8)


def tag_ends(html: str) -> tuple[list[int], list[int]]:
    """The places of all quotes and '>', and for each the '>' that ends a tag which reaches it unquoted, or -1."""
    marks = [m.start() for m in re.finditer("[\"'>]", html)]
    ends, following = [-1] * (len(marks) + 1), {}
    for i in range(len(marks) - 1, -1, -1):
        sign = html[marks[i]]
        ends[i] = marks[i] if sign == ">" else ends[following.get(sign, len(marks) - 1) + 1]
        following[sign] = i
    return marks, ends


def parse_page(html: str) -> tuple[list[list], list[tuple[int, str]]]:
    """The block elements of a page, in page order, and its texts with the number of their element.

    An element is [tag, parent, names furniture, names the article, characters in
    links, characters, punctuation, is a line of text]. Text beside elements in a
    container gets an element of its own.
    """
    nodes: list[list] = [["body", -1, 0, 0, 0, 0, 0, 0]]
    texts: list[tuple[int, str]] = []
    stack, pending, linked, at, in_link = [0], [], 0, 0, False
    ends = None

    def flush() -> None:
        nonlocal linked
        said = " ".join("".join(pending).split())
        pending.clear()
        if said:
            owner = stack[-1]
            if not nodes[owner][LINE]:
                nodes.append(["", owner, 0, 0, 0, 0, 0, 1])
                owner = len(nodes) - 1
            node = nodes[owner]
            node[LINKED] += min(linked, len(said))
            node[SIZE] += len(said)
            node[SIGNS] += said.count(".") + said.count(",")
            texts.append((owner, said))
        linked = 0

    def say(part: str) -> None:
        nonlocal linked
        if part:
            part = unescape(part) if "&" in part else part
            pending.append(part)
            linked += len(part) if in_link else 0

    while token := TOKEN.search(html, at):
        say(html[at:token.start()])
        at = token.end()
        tag = token[2] or token[5]
        if not tag:
            continue
        tag, closing, attributes = tag.lower(), token[1] or token[4], token[3] or token[6] or ""
        if token[5]:
            ends = ends or tag_ends(html)
            end = ends[1][bisect_left(ends[0], token.start(6))]
            if end >= 0:
                attributes, at = html[token.start(6):end], end + 1
        if tag in SKIPPED and not closing:
            if tag != "svg" or not attributes.endswith("/"):
                end = SKIPPED[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            continue
        flush()
        if tag in ("html", "body"):
            continue
        if closing:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if nodes[stack[d]][ROOT] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        closed = CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1):
            open_ = nodes[stack[depth]][ROOT]
            if open_ in closed:
                del stack[depth:]
            elif open_ in BOUNDS:
                break
        if tag in EMPTY:
            continue
        words, hidden = set(), False
        for name, value in ATTRIBUTE.findall(attributes):
            name = name.lower()
            if name in NAMING:
                words.update(re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", value).lower()))
            hidden = hidden or name == "hidden" or name == "style" and NOT_SHOWN.search(value) is not None
        nodes.append([tag, stack[-1], int(tag in FURNITURE or hidden or bool(words & FURNITURE_WORDS)),
                      int(tag in ("article", "main") or bool(words & ARTICLE_WORDS)), 0, 0, 0, int(tag in LINES)])
        stack.append(len(nodes) - 1)
    say(html[at:])
    flush()
    return nodes, texts


def describe(nodes: list[list]) -> np.ndarray:
    """The features of all elements of a page."""
    n = len(nodes)
    flags, lines = np.zeros(n), np.zeros(n)
    depth, children, place = [0] * n, [0] * n, [0] * n
    above = [0] * n
    sums = [[x[SIZE], x[LINKED], x[SIGNS], 1] for x in nodes]
    for i in range(1, n):
        parent = nodes[i][PARENT]
        depth[i], place[i] = depth[parent] + 1, children[parent]
        above[i] = above[parent] + nodes[i][FLAG]
        children[parent] += 1
    for i in range(n - 1, 0, -1):
        own, up = sums[i], sums[nodes[i][PARENT]]
        for k in range(4):
            up[k] += own[k]
    total = np.array(sums, float)
    parent = np.array([max(x[PARENT], 0) for x in nodes])
    flags[:], lines[:] = [x[FLAG] for x in nodes], [x[LINE] for x in nodes]
    size, siblings = total[:, 0], np.maximum(np.array(children)[parent], 1)
    return np.stack([
        flags, np.array(above), lines, np.array(depth), np.log1p(size), total[:, 1] / np.maximum(size, 1),
        total[:, 2] / np.maximum(size, 1), np.log1p(total[:, 3]), size / total[:, 3], siblings,
        np.array(place) / siblings, np.log1p(size[parent] / siblings), size / max(size[0], 1)], 1)


def choose(nodes: list[list], odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which none is kept below a dropped one."""
    n = len(nodes)
    keep, drop = odds.copy(), -odds
    for i in range(n - 1, 0, -1):
        parent = nodes[i][PARENT]
        keep[parent] += max(keep[i], drop[i])
        drop[parent] += drop[i]
    kept = np.zeros(n, bool)
    for i in range(n):
        kept[i] = keep[i] > drop[i] and (i == 0 or kept[nodes[i][PARENT]])
    return kept


def _examples(html: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Elements with text, and whether they hold main text, of a page that marks its article."""
    nodes, _ = parse_page(html)
    inside = np.zeros(len(nodes), bool)
    held = np.array([x[SIZE] for x in nodes], float)
    for i in range(1, len(nodes)):
        inside[i] = (inside[nodes[i][PARENT]] or nodes[i][ARTICLE]) and not nodes[i][FLAG]
    main = held * inside
    for i in range(len(nodes) - 1, 0, -1):
        held[nodes[i][PARENT]] += held[i]
        main[nodes[i][PARENT]] += main[i]
    return (describe(nodes)[held > 0], main[held > 0] > 0) if main[0] else None


def fit_extractor(pages: DataFrame, name: str = "page_id", html: str = "html",
                  most: int = TRAINING_PAGES) -> BoostedTrees | None:
    """Fit the trees on at most ``most`` pages with a marked article, chosen by a hash of their id.

    Returns None if no page marks its article.
    """
    marked = pages.where(F.col(html).rlike(r"(?i)<(article|main)\b|role=.?(article|main)")).select(name, html)
    chosen = marked.select(name).distinct().orderBy(F.xxhash64(name), name).limit(most)
    fields = [T.StructField("x", T.BinaryType()), T.StructField("y", T.BinaryType())]

    def work(texts: pa.Array) -> dict[str, list]:
        made = [_examples(t) for t in texts.to_pylist()]
        return {"x": [m and m[0].tobytes() for m in made], "y": [m and m[1].tobytes() for m in made]}

    found = map_texts(marked.join(F.broadcast(chosen), name), html, fields, work, []).where("x is not null").collect()
    if not found:
        return None
    found.sort()
    labels = np.frombuffer(b"".join(r["y"] for r in found), bool)
    return BoostedTrees.fit(np.frombuffer(b"".join(r["x"] for r in found)).reshape(len(labels), -1), labels)


def main_text(html: str, model: BoostedTrees | None) -> str:
    """The main text of one page: its blocks in page order, joined by spaces."""
    nodes, texts = parse_page(html)
    if not texts:
        return ""
    x = describe(nodes)
    kept = choose(nodes, model.log_odds(x) if model else np.where(x[:, 1] > 0, -1.0, 1.0))
    return " ".join(said for owner, said in texts if kept[owner])


def extract_main_text(pages: DataFrame, model: BoostedTrees | None, html: str = "html",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``main_text`` to the columns ``keep`` (all); empty where a page has none or is NULL.

    Without a model, all but the named furniture of a page is its main text.
    """
    def work(texts: pa.Array) -> dict[str, list]:
        parsed = [parse_page(t) for t in texts.to_pylist()]
        features = [describe(nodes) for nodes, _ in parsed]
        x = np.concatenate(features)
        odds = model.log_odds(x) if model else np.where(x[:, 1] > 0, -1.0, 1.0)
        ends = np.cumsum([len(f) for f in features])
        out = []
        for (nodes, said), own in zip(parsed, np.split(odds, ends[:-1])):
            kept = choose(nodes, own)
            out.append(" ".join(t for owner, t in said if kept[owner]))
        return {"main_text": out}

    return map_texts(pages, html, [T.StructField("main_text", T.StringType())], work, keep)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    found = extract_main_text(pages, fit_extractor(pages), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
