"""Tests of chat layouts and templates, using synthetic conversations."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from catchment.errors import SettingError
from catchment.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_masked_texts,
    parse_turns,
)
from catchment.llm.chat_layouts import (
    LAYOUTS,
    Messages,
    normalize_turns,
    aggregate_turns,
    profile_schemas,
)
from catchment.session import create_local_df
from tests.support import assert_same_rows, collect_sorted_column

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    rows = [
        (n // 2 or None, json.dumps(v) if isinstance(v, dict) else v)
        for n, v in enumerate(values)
    ]
    df = create_local_df(spark, rows, "conv_id bigint, record string")
    return df.withColumns(
        dict.fromkeys(["layout", "turns", "paths", "parsed"], lit("extra"))
    )


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_every_layout_to_canonical_turns(spark, as_if_large):
    parts = [
        {"type": "text", "text": "one "},
        {"type": "image"},
        {"type": "text", "text": "two"},
    ]
    cases = [
        (
            messages(EXCHANGE) | {"prompt": "also here", "meta": {"tags": [1]}},
            "messages",
            EXCHANGE,
        ),
        (
            messages([("user", parts), ("assistant", "A")]),
            "message_parts",
            [("user", "one two"), ("assistant", "A")],
        ),
        (
            messages([(None, None), ("human", '[{"text":1}]')]),
            "messages",
            [("", ""), ("human", '[{"text":1}]')],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
            "contents",
            EXCHANGE[1:],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "input": "I", "output": None},
            "instruction",
            [("user", "Q\n\nI"), ("assistant", "")],
        ),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            "prompt_completion",
            [("system", "S"), *EXCHANGE],
        ),
        ({"answer": "A", "question": "Q"}, "question_answer", EXCHANGE),
        ({"nested": {"prompt": "Q", "completion": "A"}}, None, None),
        ("{broken", None, None),
        (None, None, None),
    ]
    normalized_df = normalize_turns(records(spark, [case[0] for case in cases]))
    assert_same_rows(
        normalized_df.select("layout", "turns"), [case[1:] for case in cases]
    )


def test_schema_fingerprint_depends_only_on_paths_and_selects_declared_layout(spark):
    values = [
        {"chat": {"log": [{"who": "a", "said": "b"}] * n}, "id": n} for n in (1, 2)
    ]
    values += [{"id": "x", "chat": {"log": [{"said": "c"}, {"who": None}]}}, {"id": 3}]
    profile_df = profile_schemas(
        records(spark, values),
        {**LAYOUTS, "own": [Messages("chat.log", "who", "said")]},
    )
    paths = [
        "chat",
        "chat.log",
        "chat.log[]",
        "chat.log[].said",
        "chat.log[].who",
        "id",
    ]
    assert_same_rows(
        profile_df.drop("schema_id"), [(paths, 3, "own"), (["id"], 1, None)]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|début|>", "<|.|>", "<|fin→|>")]
)
def test_text_round_trips_and_loss_mask_covers_only_assistant_turns(spark, template):
    rng = random.Random(1)
    fragments = [
        *vars(template).values(),
        *"\\\\0123<>\n é\U0001f600",
        "turn>",
        "### Assistant:",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = [
        [
            (rng.choice(["assistant", "user", make_text()]), make_text())
            for _ in range(n % 6 + 1)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", "long " * 100_000)], EXCHANGE * 1000]
    result_df = format_chats(records(spark, map(messages, chats)), template)
    formatted = col("formatted")
    assert_same_rows(
        result_df.select(
            parse_turns(formatted, template),
            extract_masked_texts(formatted, col("loss_mask"), template),
        ),
        [
            (turns, [content for role, content in turns if role == "assistant"])
            for turns in chats
        ],
    )


def test_aggregates_turns_with_skewed_conversation_ids(spark):
    turns_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, id, NULL) AS conv_id",
        "nullif(-id, -2) AS turn",
        "if(id % 2 = 0, 'assistant', NULL) AS role",
        "repeat(string(id), 50) AS text",
    )
    result_df = format_chats(aggregate_turns(turns_df)).filter("conv_id IS NULL")
    answers = [str(n) * 50 for n in reversed(range(0, 30_000, 2)) if n % 3]
    assert_same_rows(
        result_df.select(extract_masked_texts(col("formatted"), col("loss_mask"))),
        [(answers,)],
    )


def test_default_template_formats_without_python_udfs(spark):
    result_df = format_chats(records(spark, [messages([("user", r"\ </turn>")]), None]))
    assert collect_sorted_column(result_df, "formatted") == [
        None,
        r"<turn>user<text>\0 \3</turn>",
    ]
    assert "Python" not in result_df._jdf.queryExecution().toString()
    assert format_chats(records(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("<a>", "\n", "<b>"), ("<a>", "<<b>", "<c>")]
)
def test_rejects_ambiguous_delimiters(marks):
    with pytest.raises(SettingError):
        ChatTemplate(*marks)
