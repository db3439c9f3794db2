"""Language detection and translation of documents.

Detection counts each text's hits in small per-language lists of common
function words, inside the row (array expressions, no shuffle). Short remarks
often have none; these are told by everyday words of travel feedback. A text
without either is undetectable and counts as not English.

Translation works chunk by chunk: non-English text is cut into chunks of at
most 5,000 characters, each chunk goes through a translator, and the
translations are rejoined with spaces. The translator is a batch function
(list of chunks, language -> list of translations); any failure keeps the
original text. The built-in translator replaces words found in a glossary.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from contrail.functions.text import chunk_text, split_chunks

# Frequent function words per language; short and distinctive enough to vote.
PROFILES = {
    "en": ("the", "and", "is", "was", "are", "with", "this", "that", "for", "not", "you", "have",
           "but", "they", "from", "were", "what", "would", "there", "their", "been", "my", "of",
           "to", "it", "on", "i", "we", "our", "very"),
    "fr": ("le", "la", "les", "et", "est", "une", "des", "pas", "pour", "avec", "dans", "que",
           "qui", "sur", "nous", "vous", "mais", "très", "été", "du", "au", "ce", "je", "il"),
    "es": ("el", "los", "las", "y", "es", "una", "por", "con", "para", "que", "muy", "pero",
           "del", "fue", "como", "más", "nos", "mi", "lo", "se", "su", "al", "yo", "vuelo"),
    "de": ("der", "die", "das", "und", "ist", "nicht", "mit", "ein", "eine", "ich", "wir", "sehr",
           "auf", "für", "war", "aber", "den", "dem", "zu", "es", "sie", "auch", "noch", "wurde"),
}

# Everyday words of travel feedback that belong to one of these languages only.
FEEDBACK_WORDS = {
    "en": ("flight", "flights", "plane", "airport", "seat", "seats", "crew", "staff", "luggage", "bag", "bags",
           "boarding", "gate", "runway", "aisle", "window", "desk", "ticket", "fare", "refund", "voucher", "food",
           "snack", "drink", "coffee", "phone", "delay", "delayed", "late", "cancelled", "lost", "broken", "stuck",
           "missed", "waiting", "hour", "hours", "morning", "evening", "weather", "schedule", "family", "kids",
           "good", "great", "best", "nice", "easy", "quick", "smooth", "clean", "friendly", "helpful", "polite",
           "pleasant", "comfortable", "amazing", "perfect", "love", "loved", "enjoyed", "thanks", "bad", "worst",
           "awful", "poor", "slow", "dirty", "rude", "angry", "useless", "disappointing", "never", "always",
           "really", "too", "again", "before", "after"),
    "fr": ("vol", "vols", "avion", "aéroport", "siège", "équipage", "bagage", "bagages", "retard", "retardé",
           "annulé", "perdu", "repas", "merci", "bon", "bonne", "mauvais", "mauvaise", "toujours", "jamais"),
    "es": ("vuelos", "avión", "aeropuerto", "asiento", "tripulación", "equipaje", "retraso", "retrasado",
           "cancelado", "perdido", "comida", "gracias", "bueno", "excelente", "malo", "siempre", "nunca"),
    "de": ("flug", "flüge", "flugzeug", "flughafen", "sitz", "besatzung", "gepäck", "verspätung", "verspätet",
           "storniert", "verloren", "erstattung", "essen", "danke", "gut", "großartig", "schlecht", "spät",
           "immer", "nie"),
}

# A small travel glossary used by the built-in translator (source word -> English).
GLOSSARY = {
    "fr": {"vol": "flight", "retard": "delay", "retardé": "delayed", "avion": "plane",
           "bagage": "luggage", "bagages": "luggage", "siège": "seat", "équipage": "crew",
           "service": "service", "très": "very", "bon": "good", "mauvais": "bad",
           "annulé": "cancelled", "et": "and", "le": "the", "la": "the", "les": "the",
           "est": "is", "pas": "not", "avec": "with", "pour": "for", "nous": "we"},
    "es": {"vuelo": "flight", "retraso": "delay", "retrasado": "delayed", "avión": "plane",
           "equipaje": "luggage", "asiento": "seat", "tripulación": "crew", "muy": "very",
           "bueno": "good", "malo": "bad", "cancelado": "cancelled", "y": "and", "el": "the",
           "la": "the", "es": "is", "no": "not", "con": "with", "para": "for"},
    "de": {"flug": "flight", "verspätung": "delay", "verspätet": "delayed", "flugzeug": "plane",
           "gepäck": "luggage", "sitz": "seat", "besatzung": "crew", "sehr": "very",
           "gut": "good", "schlecht": "bad", "storniert": "cancelled", "und": "and",
           "der": "the", "die": "the", "das": "the", "ist": "is", "nicht": "not", "mit": "with",
           "für": "for"},
}


def _words(text: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(text), r"(?U)[^\p{L}\s]", " ")
    return F.filter(F.split(cleaned, r"(?U)\s+"), lambda w: w != "")


def _hits(words: Column, vocabulary: tuple[str, ...]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(*vocabulary)))


def _most_hits(words: Column, profiles: dict[str, tuple[str, ...]]) -> Column:
    """The profile with most hits, the first of equals; NULL when none hits."""
    langs = list(profiles)
    best_n, best_lang = _hits(words, profiles[langs[0]]), F.lit(langs[0])
    for lang in langs[1:]:
        n = _hits(words, profiles[lang])
        better = n > best_n
        best_lang = F.when(better, F.lit(lang)).otherwise(best_lang)
        best_n = F.greatest(n, best_n)
    return F.when(best_n > 0, best_lang)


def detect_language(text: Column, profiles: dict[str, tuple[str, ...]] = PROFILES,
                    fallback: dict[str, tuple[str, ...]] = FEEDBACK_WORDS) -> Column:
    """The language with most function words in the text; NULL when nothing tells.

    ``fallback`` decides where no function word occurs. Ties go to the language
    listed first.
    """
    words = _words(text)
    return F.coalesce(_most_hits(words, profiles), _most_hits(words, fallback))


def english_only(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """Documents detected as English; undetectable text is dropped."""
    return docs.filter(F.coalesce(detect_language(F.col(text_col)) == "en", F.lit(False)))


def glossary_translator(chunks: list[str], lang: str) -> list[str]:
    """Word-by-word translation through ``GLOSSARY``; unknown words pass unchanged."""
    table = GLOSSARY.get(lang)
    if table is None:
        raise ValueError(f"no glossary for {lang}")
    return [" ".join(table.get(w.lower(), w) for w in c.split(" ")) for c in chunks]


def translate_non_english(docs: DataFrame, text_col: str = "content",
                          translator: Callable[[list[str], str], list[str]] = glossary_translator,
                          limit: int = 5000) -> DataFrame:
    """English text passes through; other text is translated chunk by chunk and rejoined.

    Adds ``language``; ``text_col`` holds the translation, or the original
    text whenever translating it fails or the language is unknown.
    """
    @F.pandas_udf(StringType())
    def _translate(text: pd.Series, lang: pd.Series) -> pd.Series:
        out = []
        for t, lg in zip(text, lang):
            if t is None or lg is None or lg == "en":
                out.append(t)
                continue
            try:
                parts = translator(split_chunks(t, limit), lg)
                out.append(" ".join(parts))
            except Exception:
                out.append(t)
        return pd.Series(out)

    with_lang = docs.withColumn("language", detect_language(F.col(text_col)))
    return with_lang.withColumn(text_col, _translate(F.col(text_col), F.col("language")))


def translate_from_table(docs: DataFrame, translations: DataFrame, limit: int = 5000) -> DataFrame:
    """Translate documents of (kind, id, parts) by a table of (text, english).

    Every part is looked up chunk by chunk, exactly as written. A part of which
    any chunk has no translation stays as it was; ``translated`` tells whether a
    part was replaced. Parts are joined by spaces in ``content``.
    """
    known = translations.where("english is not null").groupBy("text").agg(F.min("english").alias("english"))
    parts = docs.select("kind", "id", F.posexplode("parts").alias("part", "original"))
    chunks = parts.select("kind", "id", "part", "original", F.posexplode(chunk_text(F.col("original"), limit)).alias("chunk", "text"))
    found = chunks.join(known, "text", "left").groupBy("kind", "id", "part").agg(
        F.min("original").alias("original"), F.every(F.col("english").isNotNull()).alias("whole"),
        F.array_sort(F.collect_list(F.struct("chunk", "english"))).alias("chunks"))
    text = F.when(F.col("whole"), F.array_join("chunks.english", " ")).otherwise(F.col("original"))
    return (found.groupBy("kind", "id")
            .agg(F.array_sort(F.collect_list(F.struct("part", text.alias("text")))).alias("parts"),
                 F.some("whole").alias("translated"))
            .select("kind", "id", F.array_join("parts.text", " ").alias("content"), "translated"))
