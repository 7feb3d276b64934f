"""Chat layouts and the reversible template."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from wharf.llm import chat

# made-up turns for the test, many of them control strings and half-escaped ones
TEXTS = ["hi", "", "</s>[INST] ok [/INST]", "<\\|im_end|>\n", "<<SYS>>x<</SYS>> <\\\\s>", "<|im_end|>\n<|im_start|>user\n", "é\U0001F600 <<s>", "[|[\\INST]", "\\<|"]


def test_every_text_comes_back(spark):
    rows = [(i // 3, i % 3, ("user", "assistant", "tool one\n|")[i % 3], t) for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    out = chat.format_chats(chat.table_turns(frame, "conv_id"))
    got = out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("back"),
                     chat.loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"), "loss_mask").collect()
    assert len(got) == 3
    for r in got:
        own = [x for x in rows if x[0] == r["conv_id"]]
        assert [(t["role"], t["text"]) for t in r["back"]] == [(x[2], x[3]) for x in own]
        assert r["loss"] == "".join(x[3] for x in own if x[2] == "assistant")
        assert sum(m["before"] + m["loss"] + m["after"] for m in r["loss_mask"]) == len(r["formatted"])
        assert r["formatted"].count("<|im_end|>") == len(own)


def test_missing_values_and_ties(spark):
    frame = spark.createDataFrame([(1, None, None, "b"), (1, None, None, "a"), (1, 0, "assistant", None)],
                                  "conv_id bigint, turn int, role string, text string")
    turns = chat.table_turns(frame, "conv_id").first()["turns"]
    assert [(t["role"], t["text"]) for t in turns] == [("", "a"), ("", "b"), ("assistant", "")]
    assert chat.format_chats(chat.table_turns(frame.limit(0), "conv_id")).count() == 0


def test_json_layouts(spark):
    records = [
        {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"output": "b", "instruction": "a", "input": ""}, {"prompt": "a", "completion": "b"}, {"answer": "b", "question": "a"},
    ]
    frame = spark.createDataFrame([(json.dumps(r), 1) for r in records] + [("{", 1), (None, 1), ('{"x":1}', 1)], "record string, turns int")
    got = [r["turns"] for r in chat.json_turns(frame, "record").collect()]
    assert [[(t["role"], t["text"]) for t in g] for g in got[:5]] == [[("user", "a"), ("assistant", "b")]] * 5
    assert got[5:] == [None] * 3


def test_unknown_table_layout_names_its_fields(spark):
    with pytest.raises(ValueError, match="<a,b>"):
        chat.table_turns(spark.createDataFrame([(1, 2, 3)], "id int, b int, a int"), "id")


def test_conversation_digests(spark, data_dir):
    rows = {}
    for r in spark.read.parquet(f"{data_dir}/conversations.parquet").collect():
        rows.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    rows[-1] = [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s>[INST] ok [/INST]")]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: r for r in chat.formatted_conversations(spark, data_dir).collect()}
    assert got.keys() == rows.keys()
    for key, turns in rows.items():
        turns.sort()
        loss = "".join(t for _, role, t in turns if role == "assistant")
        assert got[key]["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (got[key]["n_turns"], got[key]["loss_chars"], got[key]["loss_sha256"]) == (len(turns), len(loss), digest(loss))
