"""Tests for linking, ordering and validating tool calls. All chats are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, lit, try_parse_json

from forecourt.llm.json_schemas import find_schema_violations
from forecourt.llm.tool_calls import MESSAGE_SCHEMA, format_chats
from tests.comparing import group_rows, records

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "stops": {
            "type": "array",
            "items": {"properties": {"unit": {"enum": ["km", 1]}}},
        },
    },
}
VALID_ARGUMENTS = '{"city":"Oxby"}'


def assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_call(call_id, *depends_on, name="weather", arguments=VALID_ARGUMENTS):
    return call_id, name, arguments, list(depends_on)


def tool_message(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result at {turn}", None, call_id


def user_message(conv_id, turn, text):
    return conv_id, turn, "user", text, None, None


def make_tools_df(spark):
    definitions = [("weather", json.dumps(SCHEMA))] * 2 + [(None, None)]
    return spark.createDataFrame(definitions, "name string, parameters string")


def edge_case_messages() -> list[tuple]:
    non_canonical_json = ' { "days": 2,\n"city": "É\\u00e9" } '
    return [
        *(
            user_message(1, 0, 'Say "hi"\n'),
            assistant_message(
                1,
                1,
                make_tool_call("c", "a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("a", arguments=non_canonical_json),
            ),
        ),
        *(
            tool_message(1, 2, "c"),
            user_message(1, 3, "Well?"),
            tool_message(1, 4, "a"),
            tool_message(1, 4, "a"),
            tool_message(1, 5, "b"),
        ),
        assistant_message(
            2,
            1,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            None,
            make_tool_call("u", name="other"),
            make_tool_call("m", arguments="{"),
            make_tool_call(None),
        ),
        *(
            assistant_message(2, 2, make_tool_call("u", arguments="{}")),
            tool_message(2, 0, "m"),
            tool_message(2, 9, "u"),
            tool_message(2, 9, "a"),
        ),
        *(tool_message(2, 3, call_id) for call_id in ("x", "y", "u", None)),
        *(user_message(3, 2 * i, str(i)) for i in range(40)),
        *(
            assistant_message(3, 17, make_tool_call("late")),
            tool_message(3, 999, "late"),
        ),
        *(
            user_message(None, None, "last"),
            user_message(None, 1, ""),
            user_message(None, 1, "long " * 100_000),
            (None, 0, *[None] * 4),
        ),
    ]


@pytest.fixture(scope="module")
def chats(large_scale_spark) -> dict:
    """Return the ordered parts of each formatted chat, keyed by conversation ID."""
    messages_df = large_scale_spark.createDataFrame(
        edge_case_messages()[::-1], MESSAGE_SCHEMA
    )
    conflicting_columns_df = messages_df.withColumns(
        dict.fromkeys(["chat", "place", "step", "name", "faults"], lit(0))
    )
    parts = sorted(
        records(
            format_chats(conflicting_columns_df, make_tools_df(large_scale_spark), 10)
        ),
        key=lambda row: row["part"],
    )
    return {conv_id: rows for (conv_id,), rows in group_rows(parts, "conv_id").items()}


def parse_messages(part: dict) -> list[dict]:
    return json.loads(part["chat_json"])["messages"]


def test_results_follow_their_calls_in_topological_order(chats):
    (chat,) = chats[1]
    messages = parse_messages(chat)
    assert [call["id"] for call in messages[1]["tool_calls"]] == ["a", "b", "c"]
    assert [message.get("tool_call_id", message["role"]) for message in messages] == [
        "user",
        "assistant",
        *"abc",
        "user",
    ]
    assert (
        messages[1]["tool_calls"][0]["function"]["arguments"]
        == '{"city":"Éé","days":2}'
    )
    assert (chat["n_messages"], chat["n_calls"], chat["faults"]) == (6, 3, [])


def test_all_json_is_canonical(chats):
    for text in (part["chat_json"] for parts in chats.values() for part in parts):
        assert text == json.dumps(
            json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )


def test_reports_validation_errors_without_dropping_messages(chats):
    (chat,) = chats[2]
    assert (chat["n_messages"], chat["n_calls"]) == (9, 6)
    assert chat["faults"] == [
        *(
            "$: required u",
            "cycle x",
            "cycle y",
            "duplicate_id u",
            "early_result m",
            "malformed_arguments m",
        ),
        *(
            "unanswered",
            "unanswered u",
            "unknown_tool u",
            "unlinked_result",
            "unlinked_result a",
            "unlinked_result u",
        ),
    ]


def test_splitting_long_chat_keeps_results_with_their_calls(chats):
    assert [part["n_messages"] for part in chats[3]] == [11, 10, 10, 10, 1]
    assert parse_messages(chats[3][0])[-1]["tool_call_id"] == "late"
    user_texts = [
        message["content"]
        for part in chats[3]
        for message in parse_messages(part)
        if message["role"] == "user"
    ]
    assert user_texts == [str(i) for i in range(40)]


def test_preserves_messages_with_nulls_or_tied_turns(chats):
    first, *tied, last = parse_messages(chats[None][0])
    assert (first, sorted(message["content"] for message in tied), last["content"]) == (
        {},
        ["", "long " * 100_000],
        "last",
    )


def test_deduplicates_messages_in_regular_and_oversized_chats(any_spark, chats):
    messages_df = any_spark.createDataFrame(edge_case_messages() * 20, MESSAGE_SCHEMA)
    parts = sorted(
        records(format_chats(messages_df, make_tools_df(any_spark), 10)),
        key=lambda row: row["part"],
    )
    assert {
        conv_id: rows for (conv_id,), rows in group_rows(parts, "conv_id").items()
    } == chats


def test_oversized_chat_reports_same_validation_errors(large_scale_spark, chats):
    messages_df = large_scale_spark.createDataFrame(
        edge_case_messages() * 5, MESSAGE_SCHEMA
    ).where("conv_id = 2")
    assert (
        records(format_chats(messages_df, make_tools_df(large_scale_spark), 10))
        == chats[2]
    )


def test_regular_chats_need_one_shuffle_plus_two_for_hash_join(spark, capsys):
    format_chats(
        spark.createDataFrame(edge_case_messages(), MESSAGE_SCHEMA),
        make_tools_df(spark),
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("ShuffledHashJoin"),
    ) == (3, 1)


def test_validates_arguments_at_every_nesting_level(spark):
    cases = {
        '{"city":"a","days":null,"stops":[{"unit":"km"},{"unit":1}]}': [],
        '{"city":"a","days":7.0}': [],
        '{"city":5,"days":"3"}': ["$.city: type", "$.days: type"],
        '{"city":null,"days":7.5}': ["$.city: type", "$.days: maximum", "$.days: type"],
        '{"days":0,"speed":1}': [
            "$.days: minimum",
            "$.speed: unexpected",
            "$: required",
        ],
        '{"city":"a","stops":[{},{"unit":"1"}]}': ["$.stops[1].unit: enum"],
        "[]": ["$: type"],
    }
    df = spark.createDataFrame(
        [(text, json.dumps(SCHEMA)) for text in cases], "text string, schema string"
    )
    assert (
        dict(
            df.select(
                "text", find_schema_violations(try_parse_json("text"), col("schema"))
            ).collect()
        )
        == cases
    )


def test_empty_input_returns_no_chats(spark):
    assert format_chats(
        spark.createDataFrame([], MESSAGE_SCHEMA), make_tools_df(spark)
    ).isEmpty()
