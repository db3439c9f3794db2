"""Removal of boilerplate lines by a tree of line templates.

Lines are parsed as logs are: the path in the tree is the number of tokens, then
the leading tokens; variable fields (tokens with a digit) are generalised. Below
that path the rest of a line is cut into a few segments, and a template may leave
one of them open, so that lines which differ in one place only are one template.
(After He, Zhu, Zheng and Lyu, "Drain", 2017.)

A template that recurs across documents is boilerplate and its lines are dropped.
Copies of a document, exact or near, are no evidence for that. Equal texts
count once. Of every text a sample of its runs of three words is kept, and of the
texts that hold a template, those that have most of their sample outside that line
from earlier texts count as the one of these that they share most with. Other
boilerplate in a text does not make it a copy as long as most of its words are its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.expressions import SPACE, let
from contrail.session import cut_lineage, small_side
from contrail.sources.tables import table_path

LEADING = 3
SEGMENTS = 4

# Tokens that do not vary: lines with fewer recur by chance and need more evidence.
FEWEST_TOKENS = 4
# From so many tokens on, a template may leave one segment open.
OPEN_FROM = 8

# Unrelated texts that a template must recur in; for short lines, this number divided by their tokens.
FEWEST_TEXTS = 5
SHORT_TEXTS = 100

# Of the runs of three words, one in so many is sampled, by its first word.
SAMPLE_WORDS = 12

VARIABLE = "<*>"

# Letters of scripts without spaces between words (Thai to Khmer, Japanese, Chinese); two are taken for a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _tokens(line: Column) -> Column:
    """The words of a line, those with a digit masked.

    Patterns are tried where a line may match them: letters of unspaced scripts take
    three bytes or more, and most lines have single spaces only.
    """
    line = F.when((F.octet_length(line) > 1.3 * F.length(line)) & line.rlike(UNSPACED),
                  F.regexp_replace(line, UNSPACED + "{1,2}", " $0 ")).otherwise(line)
    line = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", VARIABLE)).otherwise(line)
    line = F.when(line.rlike(r"[\x09-\x0D]|\x20\x20"), F.regexp_replace(line, SPACE + "+", " ")).otherwise(line)
    return F.split(F.trim(line), " ")


def parse_line(line: Column) -> Column:
    """The templates that a line fits, as ``keys``, and a sample of its runs of three words, as ``runs``.

    The closed template comes first, then those with an open segment, which short
    lines do not have. ``fixed`` counts the tokens that do not vary. A line of
    numbers and signs only fits no template.
    """
    def keys(tokens: Column) -> Column:
        n = F.size(tokens)
        width = F.ceil((n - LEADING) / SEGMENTS).cast("int")
        path = F.xxhash64(n, F.slice(tokens, 1, LEADING))
        parts = F.when(n >= OPEN_FROM, F.transform(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)), lambda k: F.xxhash64(
            k, F.slice(tokens, k * width + LEADING + 1, width))))
        # All segment hashes are joined by XOR: leaving one open takes it out again.
        joint = lambda p: F.aggregate(p, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
        opened = let(parts, lambda p: let(F.struct(joint(p).alias("all"), path.alias("path")), lambda s: F.transform(
            p, lambda x, k: F.xxhash64(s["path"], s["all"].bitwiseXOR(x), k))))
        closed = F.array(F.xxhash64(n, tokens))
        fixed = F.when(F.array_contains(tokens, VARIABLE), F.size(F.array_remove(tokens, VARIABLE))).otherwise(n)
        found = (F.when(fixed >= FEWEST_TOKENS, F.concat(closed, F.coalesce(opened, F.array().cast("array<bigint>"))))
                 .when(F.exists(tokens, lambda t: t.rlike(r"\p{L}")), closed))
        # The first word decides whether a run is in the sample, so copies of a line have nearly the same ones.
        some = F.array_compact(F.transform(tokens, lambda t, i: F.when(
            F.xxhash64(t) % SAMPLE_WORDS == 0, F.xxhash64(t, F.get(tokens, i + 1), F.get(tokens, i + 2)))))
        return F.struct(found.alias("keys"), fixed.alias("fixed"), some.alias("runs"))

    return let(_tokens(line), keys)


def _text_key(text: Column) -> Column:
    """Equal texts share a key, and with it the lines to drop."""
    return F.struct(F.xxhash64(text).alias("h"), F.length(text).alias("n"))


def _in_several(rows: DataFrame, value: str) -> DataFrame:
    """The values that more than one text holds, and the ``first`` of these texts."""
    held = rows.groupBy(value).agg(F.min("key.h").alias("first"), F.max("key.h").alias("last"))
    return held.where("first != last").select(value, "first")


def _shared_runs(texts: DataFrame) -> DataFrame:
    """Sampled runs of every line: how many (``n``), how many an earlier text holds (``o``), and the text that
    holds most of these first (``g``)."""
    runs = cut_lineage(texts.select("key", F.explode("runs").alias("x")).select("key", "x.run", "x.at").distinct())
    known = runs.join(small_side(cut_lineage(_in_several(runs, "run"))), "run", "left")
    other = F.when(F.col("first") != F.col("key.h"), F.col("first"))
    return known.groupBy("key", "at").agg(F.count("*").alias("n"), F.count(other).alias("o"), F.mode(other, True).alias("g"))


def _texts_needed(fixed: Column, fewest: int) -> Column:
    """Unrelated texts that a template with so many fixed tokens must recur in."""
    return F.when(fixed < FEWEST_TOKENS, F.greatest(SHORT_TEXTS / fixed, F.lit(fewest))).otherwise(fewest)


def boilerplate_lines(docs: DataFrame, text: str = "text", fewest: int = FEWEST_TEXTS) -> DataFrame:
    """For every text with boilerplate: its ``key`` and the numbers of the lines to drop (from 0)."""
    whole = F.col(text).cast("string")
    lines = F.filter(F.transform(F.split(whole, "\n"), lambda line, i: F.struct(i.alias("at"), parse_line(line).alias("line"))),
                     lambda x: x["line"]["keys"].isNotNull() | (F.size(x["line"]["runs"]) > 0))
    parsed = let(lines, lambda found: F.struct(
        F.flatten(F.transform(found, lambda x: F.transform(x["line"]["runs"], lambda r: F.struct(
            r.alias("run"), x["at"].alias("at"))))).alias("runs"),
        F.transform(F.filter(found, lambda x: x["line"]["keys"].isNotNull()), lambda x: F.struct(
            x["at"].alias("at"), x["line"]["fixed"].alias("fixed"), x["line"]["keys"].alias("keys"))).alias("lines")))
    texts = cut_lineage(docs.where(whole != "").select(_text_key(whole).alias("key"), parsed.alias("x")).select("key", "x.*"))

    places = texts.select("key", F.explode("lines").alias("x")).select(
        "key", "x.at", "x.fixed", F.explode("x.keys").alias("template"))
    places = cut_lineage(places.join(small_side(cut_lineage(_in_several(places, "template"))).select("template"), "template").distinct())
    lines = cut_lineage(_shared_runs(texts.join(places.select("key").distinct(), "key", "left_semi")))
    whole_text = lines.groupBy("key").agg(F.sum("n").alias("all"), F.sum("o").alias("shared"), F.mode("g", True).alias("g"))
    told = places.join(whole_text, "key", "left").join(lines.drop("g"), ["key", "at"], "left")
    # What a text shares outside the line decides: if it is most of it, the text counts as the earlier one.
    # Texts with nothing outside the line count as one.
    outside = F.col("all") - F.coalesce("n", F.lit(0))
    copied = 2 * (F.col("shared") - F.coalesce("o", F.lit(0))) > outside
    same = F.when(outside > 0, F.when(copied, F.col("g")).otherwise(F.col("key.h")))
    unrelated = told.select("template", "fixed", same.alias("same"))
    common = (unrelated.groupBy("template", "same").agg(F.min("fixed").alias("fixed"))
              .groupBy("template").agg(F.count("*").alias("n"), F.min("fixed").alias("fixed"))
              .where(F.col("n") >= _texts_needed(F.col("fixed"), fewest)).select("template"))
    return places.join(small_side(cut_lineage(common)), "template").groupBy("key").agg(F.collect_set("at").alias("dropped"))


def drop_boilerplate(docs: DataFrame, text: str = "text", fewest: int = FEWEST_TEXTS,
                     counts: bool = False) -> DataFrame:
    """The documents without their boilerplate lines; other lines and columns stay as they are.

    NULL texts stay NULL, and a text that is all boilerplate becomes empty.
    ``counts`` adds ``n_lines`` (before) and ``n_dropped``.
    """
    dropped = cut_lineage(boilerplate_lines(docs, text, fewest))
    rows = docs.select(F.struct(*docs.columns).alias("row"), _text_key(F.col(text).cast("string")).alias("key"))
    whole = F.col("row")[text]
    kept = F.array_join(F.filter(F.split(whole, "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    joined = rows.join(small_side(dropped), "key", "left")
    columns = [F.when(F.col("dropped").isNull(), whole).otherwise(kept).alias(c) if c == text else F.col("row")[c].alias(c)
               for c in docs.columns if not (counts and c in ("n_lines", "n_dropped"))]
    more = [F.coalesce(F.size(F.split(whole, "\n")), F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped")]
    return joined.select(*columns, *(more if counts else []))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the text that is left, and how many lines were dropped."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_boilerplate(docs, counts=True)
