"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

In a byte-pair encoding, a sequence of tokens is the encoding of its bytes
exactly if each two neighbours are the encoding of theirs. So every prefix of a
byte string has one valid last token, and the whole encoding is read by walking
these last tokens backwards. Keeping them allows exact appends (the prefixes so
far stay valid) and makes re-encoding after an edit start at the edit.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain, islice

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.llm.texts import map_texts
from contrail.sources.tables import table_path

# The split pattern of the rank files: contractions, letters, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pieces at a time: bounds memory for very long texts.
RUN = 100_000
# Distinct pieces, and pairs of tokens, that a worker remembers before it starts over.
REMEMBERED = 300_000


class Vocabulary:
    """Byte strings by rank, with the merge rule: the pair of lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.edges: dict[int, tuple[list, list]] = {}
        self.pairs: dict[tuple[int | None, int], bool] = {}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """The encoding by definition, merge after merge, until ``down_to`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            ranked = [(self.ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            lowest = min(((r, i) for r, i in ranked if r is not None), default=None)
            if lowest is None:
                break
            i = lowest[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def sides(self, token: int) -> tuple[list, list]:
        """What stands at the left and at the right edge of a token while it is built.

        Each entry is a part and the rank of the merge that takes it up (for the
        token itself: none, so infinity). A token that merging never builds has
        no entries.
        """
        known = self.edges.get(token)
        if known is None:
            data, left, right = self.tokens[token], [], []
            if self.merge(data) == [data]:
                for side, at in ((left, 0), (right, -1)):
                    part, taken = data, float("inf")
                    while True:
                        side.append((part, taken))
                        if len(part) == 1:
                            break
                        taken = self.ranks[part]
                        part = self.merge(part, 2)[at]
            known = self.edges[token] = (left, right)
        return known

    def adjacent(self, left: int | None, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding, or begin one (``left`` None).

        It can't if two parts that touch would merge before either is taken up
        by its own token; of equal merges, the one further left comes first.
        """
        begins = self.sides(right)[0]
        if left is None or not begins:
            return bool(begins)
        ranks = self.ranks
        for a, a_taken in self.sides(left)[1]:
            for b, b_taken in begins:
                rank = ranks.get(a + b)
                if rank is not None and rank < a_taken and rank <= b_taken:
                    return False
        return True


class Prefixes:
    """A byte string with the unique valid last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int | None] = [None]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the string. Work depends on the new bytes and one token's length only.

        The valid last token is unique, so the search for it ends with the first
        that fits. The one before, made longer, is tried first, then the shortest.
        """
        known = len(self.data)
        self.data = data = self.data + more
        last, v = self.last, self.vocabulary
        find, pairs = v.ranks.get, v.pairs
        if len(pairs) > REMEMBERED:
            pairs.clear()
        longer = known
        for end in range(known + 1, len(data) + 1):
            found = None
            for start in chain((longer,), range(end - 1, max(end - v.longest, 0) - 1, -1)):
                rank = find(data[start:end])
                if rank is None:
                    continue
                before = last[start]
                if start and before is None:
                    continue
                fits = pairs.get((before, rank))
                if fits is None:
                    fits = pairs[before, rank] = v.adjacent(before, rank)
                if fits:
                    found, longer = rank, start
                    break
            last.append(found)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; prefixes before it stay."""
        rest = self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(new + rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return out[::-1]


class Encoder:
    """Encodes whole texts piece by piece, each piece by its prefixes."""

    def __init__(self, vocabulary: Vocabulary, split: str = SPLIT) -> None:
        self.vocabulary = vocabulary
        self.pattern = regex.compile(split)
        self.pieces: dict[str, tuple[int, ...]] = {}

    def piece(self, text: str) -> tuple[int, ...]:
        ids = self.pieces.get(text)
        if ids is None:
            data = text.encode()
            whole = self.vocabulary.ranks.get(data)
            ids = (whole,) if whole is not None else tuple(Prefixes(self.vocabulary, data).ids())
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            self.pieces[text] = ids
        return ids

    def runs(self, text: str) -> Iterator[list[int]]:
        """The ids of a text, in runs of bounded length."""
        if len(text) <= RUN:
            found = iter(self.pattern.findall(text))
        else:
            found = (m.group() for m in self.pattern.finditer(text))
        while part := list(islice(found, RUN)):
            known = self.pieces.get
            yield list(chain.from_iterable([known(p) or self.piece(p) for p in part]))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.runs(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a rank file, read once per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(Vocabulary.read(path))
    return _ENCODERS[path]


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_texts(df: DataFrame, text: str = "text", path: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) for the whole of each text to the columns ``keep`` (all); NULL texts have none."""
    where = path or ranks_path()
    field = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    return map_texts(df, text, [field], lambda texts: {
        "token_ids": [encoder(where).encode(t) for t in texts.to_pylist()]}, keep)


def decode_ids(df: DataFrame, ids: str = "token_ids", path: str | None = None) -> DataFrame:
    """Add ``decoded`` (the exact bytes) for a column of token ids; NULL ids give no bytes."""
    where = path or ranks_path()
    kept = [c for c in df.columns if c != "decoded"]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField("decoded", T.BinaryType())])

    def run(frames):
        for frame in frames:
            frame["decoded"] = [encoder(where).decode([] if x is None else list(x))
                                for x in frame[ids]]
            yield frame

    return df.select(*kept).mapInPandas(run, schema)


def round_trips(df: DataFrame, text: str = "text", path: str | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Encode each whole text, decode the ids again, and add digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes). Ids never leave the task.
    """
    where = path or ranks_path()
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]

    def work(texts):
        coder = encoder(where)
        out: dict[str, list] = {f.name: [] for f in fields}
        for one in texts.to_pylist():
            n, ids_sha, bytes_sha = 0, hashlib.sha256(), hashlib.sha256()
            for ids in coder.runs(one):
                ids_sha.update(("," if n else "").encode() + ",".join(map(str, ids)).encode())
                bytes_sha.update(coder.decode(ids))
                n += len(ids)
            out["n_tokens"].append(n)
            out["ids_sha256"].append(ids_sha.hexdigest())
            out["decoded_sha256"].append(bytes_sha.hexdigest())
        return out

    return map_texts(df, text, fields, work, keep)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return round_trips(spark.read.parquet(table_path(folder, "documents")), keep=["doc_id"])
