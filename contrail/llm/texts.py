"""Whole texts as byte arrays: the shared ground of the Arrow-batched operators.

Operators get texts in slices of bounded size, so a task's memory does not
depend on how many or how long the texts of a partition are (one text is never
cut, so a slice is as long as its longest text at least). NULL texts are empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 20

# Rows that Spark hands to a Python worker at a time: whole texts are long rows.
BATCH_ROWS = 1000
_BATCH_SETTING, _BATCH_DEFAULT = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Words are hashed as polynomials over their bytes, in arithmetic modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def give_back_memory() -> None:
    """Return freed memory to the system: Spark keeps Python workers, and what they hold, for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_texts(df: DataFrame, text: str, fields: list[T.StructField],
              work: Callable[[pa.Array], dict[str, object]],
              keep: list[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add ``fields`` computed from the column ``text``, in one narrow pass.

    ``work`` gets an Arrow array of texts without NULLs and returns one value
    list per field. ``keep`` names the columns to carry along (all by default);
    a carried column with the name of a new field is replaced by it.

    Lowers the session's number of rows per Arrow batch if that is at its default.
    """
    settings = df.sparkSession.conf
    if settings.get(_BATCH_SETTING, _BATCH_DEFAULT) == _BATCH_DEFAULT:
        settings.set(_BATCH_SETTING, str(BATCH_ROWS))
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    schema = T.StructType([df.schema[c] for c in kept] + fields)
    arrow = to_arrow_schema(schema)
    carried = text in kept and schema[text].dataType == T.StringType()
    read = text if carried else "_text"
    source = df.select(*kept, *([] if carried else [df[text].cast("string").alias("_text")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, read, slice_bytes):
                made = work(part.column(read).fill_null(""))
                columns = [part.column(i) for i in range(len(kept))]
                columns += [pa.array(made[f.name], arrow.field(f.name).type) for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(a.type) for c, a in zip(columns, arrow)], schema=arrow)
        give_back_memory()

    return source.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    offsets = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text begins (with the end)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    n = len(texts)
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and how many words precede each text.

    ``in_word`` says for each byte value whether it belongs to a word. A word
    never crosses from one text into the next.
    """
    inside = in_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to ``n``; kept between slices."""
    if len(_TABLES.get("up", ())) < n:
        _TABLES["up"], _TABLES["down"] = _powers(BASE, n), _powers(INVERSE, n)
    return _TABLES["up"][:n], _TABLES["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; ``values`` maps byte values (equal values: equal bytes)."""
    up, down = powers(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def byte_values(fold_case: bool) -> np.ndarray:
    """One 64-bit value per byte value; ``fold_case`` gives A-Z the values of a-z."""
    codes = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return mix(codes * np.uint64(BASE))


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many precede each text.

    ``firsts`` counts the words before each text (with the total at the end).
    A text of fewer words, but not none, has one shingle: all its words.
    """
    n = np.diff(firsts)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    before = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(before[-1]) + np.repeat(firsts[:-1] - before[:-1], counts)
    length = np.repeat(np.minimum(n, size), counts)
    out = np.zeros(len(at), np.uint64)
    factor = np.uint64(BASE)
    for k in range(size):
        more = k < length
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(more, out * factor + word, out)
    return mix(out + length.astype(np.uint64)), before
