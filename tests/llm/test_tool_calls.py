"""Tests for tool call linking, ordering, validation and canonical serialization. All chat turns are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairplay.llm import json_values, tool_calls
from pairplay.session import create_small_df
from tests.checks import collect_sorted
from tests.llm.corpus import with_conflicting_columns

SCHEMA = """conv_id BIGINT, turn BIGINT, role STRING, text STRING,
            tool_calls ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>, tool_call_id STRING"""
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}
NESTED_LIST_SCHEMA = {
    "anyOf": [{"type": "integer"}, {"type": "array", "items": {"$ref": "#"}}]
}


def make_assistant_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_call(call_id, needs=None):
    return call_id, "add", json.dumps({"x": {"$result": needs} if needs else 1})


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def transcripts(spark, rows, **options):
    return tool_calls.build_transcripts(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA)), TOOLS, **options
    )


def test_conversation_serializes_to_canonical_json(spark):
    rows = [
        result(1, 5, "a", "2"),
        (1, 3, "assistant", 'Three "é"\n', None, None),
        make_assistant_turn(
            1,
            1,
            make_tool_call("b", needs="a"),
            ("a", "add", '{ "y": [1.0, 2.5e0, "\\u00e9"], "x": 1 }'),
        ),
        result(1, 2, "b", "3"),
        *[(1, 0, "user", "Count", [], None)] * 2,
    ]
    expected = (
        '{"messages":[{"content":"Count","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"x":1,"y":[1,2.5,"é"]},"id":"a","name":"add"},'
        '{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add"}]},'
        '{"content":"2","name":"add","role":"tool","tool_call_id":"a"},'
        '{"content":"3","name":"add","role":"tool","tool_call_id":"b"},'
        '{"content":"Three \\"é\\"\\n","role":"assistant"}]}'
    )
    assert collect_sorted(transcripts(spark, rows)) == [
        (1, 0, expected, 5, 2, 2, True, [])
    ]
    assert json_values.to_canonical_json(json.loads(expected)) == expected


@pytest.mark.parametrize("large", [False, True])
def test_reports_all_validation_errors_without_dropping_messages(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    rows = [
        *(
            make_assistant_turn(0, 0, make_tool_call("a")),
            result(0, 1, "a"),
            make_assistant_turn(0, 2, make_tool_call("b", "a")),
            result(0, 3, "b"),
        ),
        make_assistant_turn(1, 0, make_tool_call("a")),
        result(2, 0, "a"),
        *(
            make_assistant_turn(3, 0, make_tool_call("a")),
            result(3, 1, "a"),
            result(3, 2, "a"),
        ),
        *(
            make_assistant_turn(
                4, 0, make_tool_call("a"), make_tool_call("a"), make_tool_call(None)
            ),
            result(4, 1, "a"),
            result(4, 2, None),
        ),
        *(make_assistant_turn(5, 0, ("a", None, "{")), result(5, 1, "a")),
        *(
            make_assistant_turn(6, 0, ("a", "add", '{"x": true}'), ("b", "add", None)),
            result(6, 1, "a"),
            result(6, 1, "b"),
        ),
        *(
            make_assistant_turn(
                7, 0, make_tool_call("a", "b"), make_tool_call("b", "a")
            ),
            result(7, 1, "a"),
            result(7, 2, "b"),
        ),
        *(
            make_assistant_turn(8, 0, make_tool_call("a", "b")),
            make_assistant_turn(8, 1, make_tool_call("b", "c")),
            result(8, 2, "a"),
            result(8, 3, "b"),
        ),
        (None, None, None, None, None, None),
    ]
    actual = transcripts(spark, rows).collect()
    assert {row.conv_id: row.problems for row in actual} == {
        0: [],
        1: ["a: missing_result"],
        2: ["a: orphan_result"],
        3: ["a: duplicate_result"],
        4: ["a: duplicate_call_id", "?: missing_call_id", "?: orphan_result"],
        5: ["a: malformed_arguments", "a: unknown_tool"],
        6: ["a: invalid_arguments $.x type", "b: invalid_arguments $.x required"],
        7: ["a: dependency_cycle", "b: dependency_cycle"],
        8: ["a: later_dependency b", "b: unknown_dependency c"],
        None: ["missing_role", "missing_turn"],
    }
    assert sum(len(json.loads(row.json)["messages"]) for row in actual) == len(rows)


def test_splitting_large_conversation_keeps_calls_with_results(spark, monkeypatch):
    monkeypatch.setattr("pairplay.limits.ROWS_PER_GROUP", 50)
    rows = [
        row
        for turn in range(300)
        for row in (
            make_assistant_turn(1, turn, make_tool_call(str(turn))),
            result(1, 900 - turn, str(turn)),
        )
    ]
    rows += [(1, None, "user", f"undated {index}", None, None) for index in range(300)]
    actual = transcripts(spark, rows, turns_per_part=30).collect()
    parts_with_calls = sorted(
        (row.part, row.n_linked, row.valid) for row in actual if row.n_calls
    )
    assert parts_with_calls == [(n, 30, True) for n in range(10)]
    assert (
        sum(row.n_messages for row in actual) == len(rows)
        and max(row.n_messages for row in actual) < 90
    )


def test_handles_plain_chats_long_texts_null_calls_and_empty_tables(spark):
    plain_df = create_small_df(
        spark,
        [(1, 0, "user", "x" * 3_000_000), (1, 0, "user", "")],
        SCHEMA.split(",\n")[0],
    )
    assert [
        (row.n_messages, row.valid)
        for row in tool_calls.build_transcripts(plain_df, {}).collect()
    ] == [(2, True)]
    assert transcripts(spark, [make_assistant_turn(1, 0, None)]).first().problems == [
        "?: missing_call_id",
        "?: unknown_tool",
    ]
    assert transcripts(spark, []).collect() == []


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": ["integer", "null"]}, [1, None], [1.5, True, "1"]),
        ({"enum": [1, "a"]}, [1, "a"], [True, "b"]),
        ({"minimum": 1, "exclusiveMaximum": 3}, [1, 2.5, "x"], [0, 3]),
        ({"pattern": "^a", "maxLength": 2}, ["ab", 5], ["ba", "abc"]),
        ({"items": {"const": 0}, "minItems": 1}, [[0, 0], [...]], [[], [0, 1]]),
        (
            {"properties": {"a": {}}, "additionalProperties": False},
            [{"a": 1}],
            [{"b": 1}],
        ),
        ({"oneOf": [{"type": "number"}, {"type": "integer"}]}, [1.5], [1, "a"]),
        (
            {"items": {"$ref": "#/$defs/n"}, "$defs": {"n": {"type": "integer"}}},
            [[1], [...]],
            [[1, "a"]],
        ),
        (
            {
                "$ref": "#/definitions/n",
                "maximum": 3,
                "definitions": {"n": {"minimum": 1}},
            },
            [1, 3],
            [0, 4],
        ),
        (NESTED_LIST_SCHEMA, [1, [], [1, [[2], 3]]], ["a", [1, [[None]]]]),
    ],
)
def test_values_are_validated_against_schemas(schema, good, bad):
    json_values.check_schema(schema)
    assert not any(any(json_values.iter_violations(value, schema)) for value in good)
    assert all(any(json_values.iter_violations(value, schema)) for value in bad)


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        json_values.check_schema({"properties": {"a": {"multipleOf": 2}}})


@pytest.mark.parametrize(
    "schema",
    [
        {"items": {"$ref": "#/$defs/absent"}},
        {"$ref": "other.json#/$defs/a", "$defs": {"a": {}}},
        {"$ref": "#"},
        {
            "$defs": {
                "a": {"anyOf": [{"$ref": "#/$defs/b"}]},
                "b": {"$ref": "#/$defs/a"},
            }
        },
    ],
)
def test_rejects_unresolvable_or_circular_refs(schema):
    with pytest.raises(ValueError, match="ref to"):
        json_values.check_schema(schema)


def test_calls_are_validated_against_recursive_schemas(spark):
    wrapped_schema = NESTED_LIST_SCHEMA
    for _ in range(10):
        wrapped_schema = {"allOf": [wrapped_schema]}
    nested_json = "[" * 99 + "]" * 99
    calls = [
        ("a", "plain", nested_json),
        ("a", "plain", "[[true]]"),
        ("a", "roundabout", nested_json),
    ]
    rows = [
        row
        for conv_id, call in enumerate(calls)
        for row in (make_assistant_turn(conv_id, 0, call), result(conv_id, 1, "a"))
    ]
    actual = tool_calls.build_transcripts(
        create_small_df(spark, rows, SCHEMA),
        {"plain": NESTED_LIST_SCHEMA, "roundabout": wrapped_schema},
    )
    expected = {
        0: [],
        1: ["a: invalid_arguments $ anyOf"],
        2: ["a: arguments_too_deep"],
    }
    assert {row.conv_id: row.problems for row in actual.collect()} == expected


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200, "[" * 99_999],
)
def test_parse_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.recursive(
        scalars,
        lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
        max_leaves=10,
    )
)
def test_canonicalization_preserves_value_and_is_idempotent(value):
    text = json_values.to_canonical_json(json_values.parse(json.dumps(value, indent=2)))
    assert (
        json.loads(text) == value
        and json_values.to_canonical_json(json_values.parse(text)) == text
    )
