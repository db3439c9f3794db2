"""Quality rules judged by host.

Every document is measured by column expressions. A few rules are plain
(``base_failed``). The others are weak signs alone, so they count only where a
host often breaks them: failures are summed by host, the host's rate is shrunk
towards the rate of all hosts with a beta prior fitted to them, and the verdict
on the host is joined back. In a strict host, a document that breaks a weak rule
is dropped; one that breaks none is kept wherever it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.expressions import let, words_of
from contrail.session import cut_lineage, small_side
from contrail.sources.tables import table_path

FEWEST_WORDS = 50
MOST_REPEATED = 0.5

# Weak rules: signs per word, repeated lines, mean length of a word.
MOST_SIGNS = 0.1
MOST_REPEATED_LINES = 0.3
WORD_LENGTH = (2.5, 12.0)

# A host is strict from this shrunk rate of documents that break a weak rule.
STRICT_RATE = 0.3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in runs of three words that a text holds more than once.

    Runs are sorted by hash, so equal ones become neighbours; the work grows with
    n log n in the number of words. Only texts that repeat a run are looked at
    word by word.
    """
    size = F.size(words)
    runs = F.when(size >= 4, F.transform(
        F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")),
            lambda s: s["n"])

    def repeated(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(pairs, lambda s: F.filter(F.transform(s, lambda p, k: F.when(
            (p["h"] == F.get(s, k - 1)["h"]) | (p["h"] == F.get(s, k + 1)["h"]), p["i"])), lambda p: p.isNotNull()))
        return covered(F.array_sort(places))

    return F.coalesce(let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h))), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text; columns of their names are replaced.

    Words are separated by ASCII white space. NULL and empty texts measure 0.
    Of equal lines with a word, all but the first count as repeated.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)
    words = let(words_of(whole), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    out = docs.select(*[c for c in docs.columns if c not in MEASURES], words.alias("_words"),
                      F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                      let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    kept = [c for c in out.columns if c not in ("_words", "n_symbols", "n_dup_lines")]
    return out.select(*kept, "_words.n_words", "_words.word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words")


def base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def weakly_failed() -> Column:
    mean = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return ((F.col("n_symbols") > MOST_SIGNS * F.col("n_words")) | ~mean.between(*WORD_LENGTH)
            | (F.col("n_dup_lines") * 10 > MOST_REPEATED_LINES * F.col("n_words")))


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """Failure rate of every host, shrunk by a beta prior, and whether the host is strict.

    The prior has the mean of all documents and, by the method of moments over
    hosts, a weight that is high where hosts differ by chance only.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum((base_failed() | weakly_failed()).cast("int")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.coalesce(F.sum("failed") / F.sum("n"), F.lit(0.0)).alias("mean"),
                      F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"),
                      F.coalesce(F.avg(1 / F.col("n")), F.lit(1.0)).alias("chance")).first()
    even = prior["mean"] * (1 - prior["mean"])
    own = max(prior["spread"] - even * prior["chance"], 1e-6)
    weight = min(max(even / own - 1, 1.0), 1000.0)
    shrunk = (F.col("failed") + weight * prior["mean"]) / (F.col("n") + weight)
    return hosts.select("host", shrunk.alias("host_rate"), (shrunk > STRICT_RATE).alias("strict"))


def judge_by_host(docs: DataFrame, host: str = "source", text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add the measures, ``base_failed``, ``host_rate`` and ``kept`` to ``keep`` (all columns but the text).

    Documents without a host form one host of their own.
    """
    added = [*MEASURES, "base_failed", "host_rate", "kept"]
    names = [c for c in (keep if keep is not None else [c for c in docs.columns if c != text]) if c not in added]
    rows = docs.select(*names, F.col(host).alias("_host"), F.col(text).alias("_text"))
    measured = cut_lineage(measure(rows, "_text").drop("_text"))
    verdicts = small_side(host_verdicts(measured, "_host"))
    return measured.join(verdicts, measured["_host"].eqNullSafe(verdicts["host"]), "left").select(
        *names, *MEASURES, base_failed().alias("base_failed"), "host_rate",
        (~base_failed() & ~(F.col("strict") & weakly_failed())).alias("kept"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, judged by its source."""
    return judge_by_host(spark.read.parquet(table_path(folder, "documents")), keep=["doc_id"])
