"""Chat layouts and the round trip of formatted text; all records are made up for the test."""

import json

from pyspark.sql import functions as F

from crease.llm.chat import canonical_turns, formatted_text, learned_texts, read_turns, segments

ODD = ["", "plain", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\n", "<\\|im_end|> <\\\\s> [\\INST]", "<<SYS>><</SYS>>", "a\\", "<", "é\n\n$1"]

RECORDS = {
    "messages": ({"messages": [{"role": "user", "content": "a"}, {"role": "to ol\n", "content": None}], "id": 7}, [("user", "a"), ("to ol\n", "")]),
    "conversations": ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("user", "a"), ("assistant", "b")]),
    "completion": ({"completion": "b", "prompt": "a", "meta": {"x": [1]}}, [("user", "a"), ("assistant", "b")]),
    "response": ({"system": "s", "prompt": "a", "response": None}, [("system", "s"), ("user", "a"), ("assistant", "")]),
    "instruction": ({"instruction": "i", "input": "x", "output": "o"}, [("user", "i"), ("user", "x"), ("assistant", "o")]),
    "question": ({"question": "q", "answer": "a"}, [("user", "q"), ("assistant", "a")]),
}


def test_layouts_give_their_turns(spark):
    rows = [(name, json.dumps(record)) for name, (record, _) in RECORDS.items()]
    rows += [("empty", '{"messages": []}'), ("both", '{"prompt": "a", "completion": "b", "answer": "c"}'), ("none", "{}"), ("broken", '{"prompt": '), ("null", None)]
    found = canonical_turns(spark.createDataFrame([(*r, "t", 5) for r in rows], "id string, record string, turns string, layout int")).collect()
    got = {r["id"]: (r["layout"], r["turns"] and [tuple(t) for t in r["turns"]]) for r in found}
    assert {name: got[name] for name in RECORDS} == {name: (name, turns) for name, (_, turns) in RECORDS.items()}
    assert got["empty"] == ("messages", []) and all(got[x] == (None, None) for x in ("both", "none", "broken", "null"))


def test_formatted_text_reads_back(spark):
    talks = [[(role, text) for text in ODD for role in ("user", "assistant", "a b\n%")], [("assistant", "<s>")], []]
    rows = spark.createDataFrame(enumerate(talks), "id int, turns array<struct<role string, text string>>")
    made = rows.withColumn("pieces", segments(F.col("turns"))).select(
        "id", learned_texts(F.col("pieces")).alias("learned"), formatted_text(F.col("pieces")).alias("text")
    )
    for r in made.withColumn("read", read_turns(F.col("text"))).collect():
        turns = talks[r["id"]]
        assert [tuple(x) for x in r["read"]] == turns
        assert r["learned"] == [text for role, text in turns if role == "assistant"]
        assert r["text"].count("<|im_end|>") == len(turns) and "</s>" not in r["text"] and "[INST]" not in r["text"]
