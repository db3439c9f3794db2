"""Personal data in texts, by patterns and by weakly supervised span labelling.

E-mail addresses, IPv4 addresses, card numbers and international phone numbers
are found by their patterns. Beyond these, credentials and national phone
numbers are candidates. Three labelers vote on each: its form, a gazetteer of
words before it, and the signs around it. Expectation maximisation estimates how
reliable each labeler is from their agreement alone, and the resulting
probabilities train the classifier that decides on a span by its features.

All of it is column expressions; only counts of vote patterns, whose number is
fixed, are read back for the estimates.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.expressions import let
from contrail.session import cut_lineage
from contrail.sources.tables import table_path

# Possessive repeats and the look-behinds keep the work linear in the length of
# a text; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{16,}+",
    "local_phone": r"(?<![0-9+(.-])\(?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9.-])",
}

# Words that announce a credential or a phone number.
GAZETTEER = ["api", "apikey", "auth", "bearer", "credential", "key", "passwd", "password", "pwd", "secret", "token",
             "call", "cell", "contact", "fax", "mobile", "phone", "tel", "telefon", "telefono", "telephone", "whatsapp"]

# Characters before a span that the labelers look at.
CONTEXT = 24
# Matches of a text that are placed together: an array that grows by one is copied each time.
BLOCK = 256
ROUNDS = 50
VOTES = ["form", "word", "signs"]
FEATURES = ["length", "digits", "letters"]


def find(text: Column, pattern: str) -> Column:
    """All matches of a pattern: first code point, end, the match, and what stands before it."""
    empty = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")

    def place(s: Column) -> Column:
        hits, parts, n = s["hits"], s["parts"], F.size(s["hits"])
        blocks = F.sequence(F.lit(0), F.floor((n - 1) / BLOCK).cast("int"))
        numbers = lambda b: F.sequence(b * BLOCK, F.least(n, (b + 1) * BLOCK) - 1)
        length = lambda b: F.aggregate(numbers(b), F.lit(0), lambda sum_, i: sum_ + F.length(parts[i]) + F.length(hits[i]))
        # Where each block of matches begins; matches are then placed within their block.
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + length(b))))

        def add(done: Column, i: Column, begin: Column) -> Column:
            last = F.when(F.size(done) > 0, F.element_at(done, -1)["end"]).otherwise(begin)
            return let(last + F.length(parts[i]), lambda start: F.concat(done, F.array(F.struct(
                start.alias("start"), (start + F.length(hits[i])).alias("end"), hits[i].alias("found"),
                F.right(parts[i], F.lit(CONTEXT)).alias("before")))))

        placed = let(begins, lambda begin: F.flatten(F.transform(blocks, lambda b: F.aggregate(
            numbers(b), empty, lambda done, i: add(done, i, begin[b])))))
        return F.when(n > 0, placed).otherwise(empty)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: let(F.struct(
        hits.alias("hits"), F.when(F.size(hits) > 0, F.split(text, pattern, -1)).alias("parts")), place))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        doubled = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """What a match must fulfil beyond its pattern."""
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: let(
            F.regexp_replace(p, "^0+", ""), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))))
    if kind == "card":
        return let(_digits(found), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _kind_spans(text: Column, rank: int, kind: str) -> Column:
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    hits = F.filter(find(text, PATTERNS[kind]), lambda m: _holds(kind, m["found"]))
    spans = F.transform(hits, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    worth = F.contains(text, F.lit(SIGNS[kind]))
    return F.when(worth if kind == "email" else worth & text.rlike("[0-9]"), spans).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of the plain patterns by start, then in the order of the patterns."""
    return F.array_sort(F.concat(*[_kind_spans(text, rank, kind) for rank, kind in enumerate(PATTERNS)]))


def _described(kind: str, m: Column) -> Column:
    """A candidate with the votes of the labelers and the features of the classifier."""
    found, before = m["found"], F.lower(m["before"])
    n, digits = F.length(found), F.length(_digits(found))
    if kind == "secret":
        form = found.rlike("[A-Za-z]") & (n >= 20) & ~found.rlike("[-_/]{2}|[a-z]{8}")
    else:
        form = found.rlike(r"^\(|^0")
    word = before.rlike(r"\b(?:" + "|".join(GAZETTEER) + r")\b[^\w]*$")
    signs = before.rlike("[=:\"'(]\\s*$")
    return F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        *[v.cast("int").alias(a) for v, a in zip((form, word, signs), VOTES)],
        F.least(F.floor(n / 8), F.lit(8)).cast("int").alias("length"),
        F.floor(digits * 4 / n).cast("int").alias("digits"),
        (found.rlike("[a-z]").cast("int") + 2 * found.rlike("[A-Z]").cast("int")).alias("letters"))


def _kind_candidates(text: Column, kind: str) -> Column:
    return F.transform(find(text, CANDIDATES[kind]), lambda m: _described(kind, m))


def candidate_spans(text: Column) -> Column:
    """Spans that may be personal data beyond the plain patterns."""
    return F.when(text.rlike("[0-9]"), F.concat(*[_kind_candidates(text, kind) for kind in CANDIDATES]))


def estimate(counts: list[dict]) -> dict[str, dict[tuple[str, int], float]]:
    """From counts of votes and features: for each kind, the log odds of every feature value.

    Expectation maximisation over independent labelers with two true classes,
    started from labelers that are right four times of five. The probabilities of
    the vote patterns then weigh the counts of a naive Bayes classifier. The key
    ('', 0) has the log odds of the kind as a whole.
    """
    out = {}
    for kind in sorted({c["kind"] for c in counts}):
        rows = [c for c in counts if c["kind"] == kind]
        share, right = 0.5, {v: (0.8, 0.2) for v in VOTES}
        for _ in range(ROUNDS):
            for c in rows:
                yes, no = share, 1 - share
                for v in VOTES:
                    yes *= right[v][0] if c[v] else 1 - right[v][0]
                    no *= right[v][1] if c[v] else 1 - right[v][1]
                c["p"] = yes / (yes + no)
            total, real = sum(c["n"] for c in rows), sum(c["n"] * c["p"] for c in rows)
            share = (real + 1) / (total + 2)
            right = {v: ((sum(c["n"] * c["p"] * c[v] for c in rows) + 4) / (real + 5),
                         (sum(c["n"] * (1 - c["p"]) * c[v] for c in rows) + 1) / (total - real + 5)) for v in VOTES}
        odds = {("", 0): log(share / (1 - share))}
        for f in [*VOTES, *FEATURES]:
            seen = defaultdict(lambda: [0.5, 0.5])
            for c in rows:
                seen[c[f]][0] += c["n"] * c["p"]
                seen[c[f]][1] += c["n"] * (1 - c["p"])
            size = len(seen) / 2
            for value, (yes, no) in seen.items():
                odds[f, value] = log(yes / (real + size)) - log(no / (total - real + size))
        out[kind] = odds
    return out


def _accepted(span: Column, model: dict[str, dict[tuple[str, int], float]]) -> Column:
    table = {f"{kind}:{f}:{value}": x for kind, odds in model.items() for (f, value), x in odds.items()}
    if not table:
        return F.lit(False)
    odds = F.create_map(*map(F.lit, chain.from_iterable(table.items())))
    look = lambda f, value: F.coalesce(odds[F.concat_ws(":", span["kind"], F.lit(f), value)], F.lit(0.0))
    return sum((look(f, span[f]) for f in [*VOTES, *FEATURES]), look("", F.lit(0))) > 0


def personal_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``base`` and ``spans`` to the columns ``keep`` (all but the text).

    Both are arrays of start, rank, end and kind in code points, end exclusive,
    sorted by start; ``spans`` holds the base spans and those the classifier adds
    where no base span lies. NULL and empty texts have none.
    """
    names = [c for c in (keep if keep is not None else [c for c in docs.columns if c != text]) if c not in ("base", "spans")]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.select(*names, base_spans(whole).alias("base"), candidate_spans(whole).alias("_more"))
    found = cut_lineage(found)
    counted = found.select(F.explode("_more").alias("s")).groupBy(*[f"s.{c}" for c in ["kind", *VOTES, *FEATURES]])
    model = estimate([r.asDict() for r in counted.agg(F.count("*").alias("n")).collect()])
    more = F.filter("_more", lambda s: _accepted(s, model) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    more = F.transform(more, lambda s: F.struct(s["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"),
                                                s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(*names, "base", F.when(F.size("_more") > 0, F.array_sort(F.concat("base", more)))
                        .otherwise(F.col("base")).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = personal_spans(spark.read.parquet(table_path(folder, "documents")), keep=["doc_id"])
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["kind"]), kind)) for kind in PATTERNS]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(PATTERNS, counts)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
