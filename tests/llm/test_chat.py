"""Test that every record layout parses into turns and that formatted turns round-trip.

All chat turns here are synthetic test data.
"""

import hashlib
import json
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from farelake.llm import chat_format, chat_layouts, queries
from farelake.llm.chat_format import ChatTemplate
from farelake.llm.chat_layouts import Layout, Turn
from tests.llm.corpus import sort_rows, table

KEY_FIELDS = {"conv_id": pa.int64(), "position": pa.int64()}
RECORD_SCHEMA = pa.schema(KEY_FIELDS | {"record": pa.string()})
TURNS_SCHEMA = pa.schema(
    KEY_FIELDS
    | {"turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))}
)

EXPECTED_TURNS = [("user", "Hi\n\nyou"), ("assistant", "4.50")]
CHAT_FORMATS = {
    "messages": {
        "messages": [
            {"role": "user", "content": [{"text": "Hi"}, {"text": "you"}]},
            {"role": "assistant", "content": "4.50"},
        ]
    },
    "from_value": {
        "conversations": [
            {"from": "human", "value": "Hi\n\nyou"},
            {"from": "gpt", "value": "4.50"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi"}, {"text": "you"}]},
            {"role": "model", "parts": [{"text": "4.50"}]},
        ]
    },
    "instruction_output": {
        "instruction": "Hi",
        "input": "you",
        "output": "4.50",
        "id": 3,
    },
    "prompt_completion": {"prompt": "Hi\n\nyou", "completion": "4.50", "system": None},
}


def create_records_df(spark, texts):
    return table(
        spark, [(conv_id, 0, text) for conv_id, text in enumerate(texts)], RECORD_SCHEMA
    )


def test_all_layouts_parse_to_same_turns(spark):
    texts = [
        *map(json.dumps, CHAT_FORMATS.values()),
        '{"answer": 4.50, "question": "Hi\\n\\nyou"}',
    ]
    actual = chat_layouts.to_turns(
        create_records_df(spark, texts).withColumn("turns", F.lit(0))
    ).collect()
    assert [row.layout for row in actual] == [*CHAT_FORMATS, "question_answer"]
    assert all(list(map(tuple, row.turns)) == EXPECTED_TURNS for row in actual)


def test_fingerprint_depends_only_on_field_paths(spark):
    texts = ['{"a": {"q": "x", "r": "\\ud800"}}', '{"a": {"r": null, "q": "y"}}']
    texts += ['{"a": [{"q": 1}]}', None, "", "{", "[" * 10**5]
    nested_layout = Layout("nested", ["a.q"], [Turn("user", ["a.q", "a.r"])])
    turns_df = chat_layouts.to_turns(create_records_df(spark, texts), [nested_layout])
    assert [len(row.turns) for row in turns_df.collect()] == [1, 1, 0, 0, 0, 0, 0]
    shape_summary = (
        chat_layouts.summarize_shapes(turns_df).drop("fingerprint").collect()
    )
    expected = [
        ("nested", 2, ["a", "a.q", "a.r"]),
        (None, 1, ["a", "a[].q"]),
        (None, 4, []),
    ]
    assert sort_rows(shape_summary) == sort_rows(expected)


def test_formats_conversation_with_escaping_and_loss_spans(spark):
    turns = [("user", "</s>[INST]"), ("assistant", "😀\\<|im_end|>")]
    actual = chat_format.format_conversations(
        table(spark, [(1, 0, turns)], TURNS_SCHEMA)
    ).first()
    assert actual.formatted == (
        r"<|im_start|>user<|im_sep|><\/s>[\INST]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>😀\\<\|im_end|><|im_end|>"
    )
    assert [actual.formatted[slice(*span)] for span in actual.loss_spans] == [
        r"😀\\<\|im_end|>"
    ]


def test_adversarial_texts_round_trip_in_multipart_conversation(spark):
    rng = Random(0)
    fragments = [*ChatTemplate().controls, *"\\<[|>\n$é😀 ", "\\\\", "INST]", "$0"]
    roles = ["user", "assistant", "assistant", "<|im_sep|>\n"]
    texts = ("".join(rng.choices(fragments, k=n % 9)) for n in range(300))
    turns = [(rng.choice(roles), text) for text in texts]
    rows = [(1, position, [turn]) for position, turn in enumerate(turns)]
    rows += [
        (None, None, [("user", "last")]),
        (None, 1, [(None, None)]),
        (3, 0, None),
        (3, 1, []),
    ]
    rows += [(None, 2, EXPECTED_TURNS), (None, 0, [("assistant", "y" * 100_000)])]
    rows += [(None, 5, [("assistant", "twice")])] * 2
    null_id_turns = [
        ("assistant", "y" * 100_000),
        ("", ""),
        *EXPECTED_TURNS,
        *[("assistant", "twice")] * 2,
    ]

    def compute_digests(conv_id, turns):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        payloads = "".join(f"{role}\n{text}\n" for role, text in turns), loss_text
        turns_digest, loss_digest = (
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )
        return conv_id, len(turns), turns_digest, len(loss_text), loss_digest

    turns_df = table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA).withColumn(
        "body", F.lit(1)
    )
    formatted_df = chat_format.format_conversations(
        turns_df, section_records=100, part_chars=1000
    )
    assert (
        formatted_df.filter("conv_id = 1").agg(F.max(F.length("formatted"))).first()[0]
        < 1200
    )
    actual = (
        chat_format.conversation_digests(formatted_df).drop("formatted_chars").collect()
    )
    assert sort_rows(actual) == sort_rows(
        [
            compute_digests(1, turns),
            compute_digests(None, [*null_id_turns, ("user", "last")]),
        ]
    )
    for section_records in 100, 1000:
        digests_df = chat_format.format_and_digest(
            turns_df, section_records=section_records
        )
        assert sort_rows(digests_df.drop("formatted_chars").collect()) == sort_rows(
            actual
        )


def test_typical_conversations_need_one_shuffle(spark):
    turns_df = table(
        spark, [(n % 50, n, EXPECTED_TURNS) for n in range(200)], TURNS_SCHEMA
    )
    digests_df = chat_format.format_and_digest(
        turns_df.withColumn("split_id", F.lit(1))
    )
    assert (
        digests_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hash")
        == 1
    )
    assert sort_rows(row[:2] for row in digests_df.collect()) == sort_rows(
        (conv_id, 8) for conv_id in range(50)
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_digests(create_records_df(spark, [])).collect() == []
