"""Chat formatting: exact round trips in all layouts. The conversations are made up."""

import hashlib
import json
import random

from contrail.llm.chat_format import (END, START, apply_template, escape, format_records, formatted_conversations,
                                      read_template, turns_of, unescape)


def test_escaping_is_reversible_and_leaves_no_control_strings():
    draw = random.Random(1)
    bits = ["<", "|", ">", "[", "INST]", "/", "s>", "\\", "<s>", "</s>", START, END, "\n", "é", "<<SYS>>", "end", "turn"]
    for _ in range(5000):
        turns = [("".join(draw.choices(bits, k=draw.randint(0, 3))), "".join(draw.choices(bits, k=draw.randint(0, 9))))
                 for _ in range(2)]
        formatted, _ = apply_template(turns)
        assert read_template(formatted) == turns
        assert unescape(escape(turns[0][1])) == turns[0][1]
        assert not any(c in escape(turns[0][1]) for c in (START, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_layouts():
    pair = [("user", "a"), ("assistant", "b")]
    assert turns_of({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "id": 3})[1] == pair
    assert turns_of({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]})[1] == pair
    assert turns_of({"instruction": "a", "output": "b", "source": {"x": 1}}) == ("instruction", pair)
    assert turns_of({"question": "a", "answer": "b"})[1] == turns_of({"prompt": "a", "completion": "b"})[1] == pair
    assert turns_of({"prompt": "a"}) == turns_of([1]) == turns_of("x") == (None, [])


def test_records_and_tables(spark):
    df = spark.createDataFrame([(1, "{"), (2, None), (3, json.dumps({"prompt": None, "response": "é</s>"}))], "id long, record string")
    got = {r.id: (r.layout, [r.formatted[s.start:s.end] for s in r.loss_spans]) for r in format_records(df).collect()}
    assert got == {1: (None, []), 2: (None, []), 3: ("prompt_response", ["é<\\/s>"])}
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", None), (1, 3, None, "x"), (1, 4, "assistant", "ñ"), (2, 1, "system", "</s>")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in formatted_conversations(table).collect()}
    assert found[1].turns_sha256 == digest("user\n\nassistant\nb\n\nx\nassistant\nñ\n")
    assert (found[1].loss_chars, found[1].loss_sha256, found[2].loss_chars) == (2, digest("bñ"), 0)
    assert formatted_conversations(table.limit(0)).count() == 0


def test_records_with_fields_of_several_layouts():
    """Made-up records: turns win over single fields, and other fields don't matter."""
    said = [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}, "x"]
    assert turns_of({"prompt": "p", "messages": said}) == ("messages", [("user", "a"), ("assistant", "b")])
    assert turns_of({"instruction": "i", "response": "r"}) == ("instruction_response", [("user", "i"), ("assistant", "r")])
    assert turns_of({"instruction": "i", "input": "n", "output": "o", "response": "r", "id": 1})[0] == "instruction_input"
    assert turns_of({"prompt": "p", "messages": []}) == turns_of({"prompt": "p"}) == (None, [])
