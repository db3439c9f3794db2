"""Chat formatting of records in mixed layouts.

Records are JSON objects. The paths of their nested fields, hashed, select one of
a list of declarative layouts, which says where roles and texts are; so prompts,
instructions and message lists all become the same turns. The template marks
turns and escapes its own and other common control strings inside texts, which
can be undone exactly.
"""

from __future__ import annotations

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.texts import map_texts

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Layouts: either a list of turns with the fields of role and text, or one field per role.
LAYOUTS = {
    "turns": {"each": "turns", "role": "role", "text": "text"},
    "messages": {"each": "messages", "role": "role", "text": "content"},
    "conversations": {"each": "conversations", "role": "from", "text": "value", "roles": ROLES},
    "instruction_input": {"fields": [("system", "instruction"), ("user", "input"), ("assistant", "output")]},
    "instruction": {"fields": [("user", "instruction"), ("assistant", "output")]},
    "instruction_response": {"fields": [("user", "instruction"), ("assistant", "response")]},
    "prompt_response": {"fields": [("user", "prompt"), ("assistant", "response")]},
    "prompt_completion": {"fields": [("user", "prompt"), ("assistant", "completion")]},
    "question_answer": {"fields": [("user", "question"), ("assistant", "answer")]},
}


def paths(value: object, at: str = "") -> set[str]:
    """The paths of all nested fields, whatever they hold; list items share a path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {f"{at}.{k}"} | paths(v, f"{at}.{k}")}
    if isinstance(value, list):
        return {p for v in value for p in paths(v, f"{at}[]")}
    return set()


def _layout_paths(layout: dict) -> set[str]:
    if "each" in layout:
        return {f".{layout['each']}", *(f".{layout['each']}[].{layout[k]}" for k in ("role", "text"))}
    return {f".{field}" for _, field in layout["fields"]}


KNOWN = set().union(*map(_layout_paths, LAYOUTS.values()))


def fingerprint(found: set[str]) -> str:
    """A hash of the field paths that any layout knows; other fields don't matter."""
    return hashlib.sha256("\n".join(sorted(found & KNOWN)).encode()).hexdigest()


BY_FINGERPRINT = {fingerprint(_layout_paths(layout)): name for name, layout in LAYOUTS.items()}


def layout_of(found: set[str]) -> str | None:
    """The layout with just these fields or else, by the order of ``LAYOUTS``, the first one whose fields are all there."""
    mark = fingerprint(found)
    if mark not in BY_FINGERPRINT:
        BY_FINGERPRINT[mark] = next((name for name, layout in LAYOUTS.items() if _layout_paths(layout) <= found), None)
    return BY_FINGERPRINT[mark]


def turns_of(record: object) -> tuple[str | None, list[tuple[str, str]]]:
    """The layout of a record, and its turns as (role, text); none if no layout fits."""
    name = layout_of(paths(record))
    if name is None:
        return None, []
    layout = LAYOUTS[name]
    if "each" in layout:
        pairs = [(t.get(layout["role"]), t.get(layout["text"])) for t in record[layout["each"]] if isinstance(t, dict)]
        pairs = [(layout.get("roles", {}).get(role, role), text) for role, text in pairs]
    else:
        pairs = [(role, record[field]) for role, field in layout["fields"]]
    plain = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    return name, [(plain(role), plain(text)) for role, text in pairs]


START, END = "<|turn|>", "<|end|>"

# Control strings of this and other templates; a backslash after the first sign takes their effect.
CONTROL = re.compile(r"([<\[])(?=\|[^<>|]*\||/?s>|/?INST\]|<SYS>>|</SYS>>)")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def apply_template(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and where in it the texts of the assistant are (code points)."""
    parts, at, loss = [], 0, []
    for role, text in turns:
        head, body = f"{START}{escape(json.dumps(role)[1:-1])}\n", escape(text)
        if role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), loss


def read_template(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    out = []
    for part in formatted.split(START)[1:]:
        role, _, body = part.partition("\n")
        out.append((json.loads(f'"{unescape(role)}"'), unescape(body[:-len(END) - 1])))
    return out


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def format_records(df: DataFrame, record: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_spans`` for a column of JSON records.

    A record that is no JSON, NULL, or in no known layout has a NULL layout and an
    empty conversation. A missing role or text is empty.
    """
    fields = [T.StructField("layout", T.StringType()), T.StructField("formatted", T.StringType()),
              T.StructField("loss_spans", SPANS)]

    def work(records: pa.Array) -> dict[str, list]:
        out: dict[str, list] = {f.name: [] for f in fields}
        for text in records.to_pylist():
            try:
                layout, turns = turns_of(json.loads(text))
            except ValueError:
                layout, turns = None, []
            formatted, loss = apply_template(turns)
            for name, value in zip(out, (layout, formatted, loss)):
                out[name].append(value)
        return out

    return map_texts(df, record, fields, work, keep)


def conversation_records(rows: DataFrame, name: str = "conv_id") -> DataFrame:
    """One JSON record per conversation from a table of turns, in order of turn, then role and text."""
    turns = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy(name).agg(F.to_json(F.struct(turns.alias("turns"))).alias("record"))


def read_back(formatted: DataFrame, keep: list[str]) -> DataFrame:
    """Digests of what a reader of the formatted conversations gets: all turns, and what a loss covers."""
    schema = T.StructType([formatted.schema[c] for c in keep] + [
        T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType())])
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(frames):
        for frame in frames:
            made = []
            for text, spans in zip(frame.pop("formatted"), frame.pop("loss_spans")):
                turns = read_template(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                made.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(loss), digest(loss), len(text)))
            for k, field in enumerate(schema.fields[len(keep):]):
                frame[field.name] = [m[k] for m in made]
            yield frame

    return formatted.select(*keep, "formatted", "loss_spans").mapInPandas(run, schema)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format all conversations of a table of turns, and read them back as digests."""
    return read_back(format_records(conversation_records(rows), keep=["conv_id"]), ["conv_id"])
