"""Tests for tool-call linking, using synthetic chat turns."""

import json
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from mulescope.llm import call_order
from mulescope.llm.json_schema import find_schema_violations
from mulescope.llm.tool_calls import format_conversations
from tests.llm.corpus import table, with_clashing_columns

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    },
    "any": {},
}

MALFORMED_DEPENDS_ON_CALL = '{"id": "b", "name": "any", "depends_on": "a"}'
RESULT_WITHOUT_CONTENT = (
    '{"tool_call_id": "a", "output": "THE ANSWER", "is_error": true}'
)
RESULT_WITH_EXTRA_FIELDS = (
    '{"tool_call_id": "b", "seconds": 2, "content": null, "is_error": true}'
)


def make_tool_call(call_id, *depends_on, name="any", arguments=None) -> tuple[str, str]:
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }
    return "tool_call", json.dumps(body, indent=1)


def result(call_id, content="done") -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def make_turn_rows(conv_id, *messages) -> list[tuple]:
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(table(spark, schema, rows))


def outline(record) -> list[str]:
    """Summarize each message as its text, ``id(`` (call) or ``id)`` (result), plus any errors."""
    lines = []
    for message in json.loads(record.json)["messages"]:
        if "tool_call" in message:
            label = message["tool_call"]["id"] + "("
        elif "tool_call_id" in message:
            label = message["tool_call_id"] + ")"
        else:
            label = message["content"]
        lines.append(" ".join([label, *message.get("errors", [])]))
    return lines


def make_shuffled_graph() -> list[tuple]:
    rng = random.Random(0)
    calls = [
        make_tool_call(f"c{n}", *[f"c{m}" for m in range(n) if rng.random() < 0.15])
        for n in range(20)
    ]
    return rng.sample([*calls, *[result(f"c{n}") for n in range(20)]], 40)


@pytest.fixture(scope="module")
def records(spark) -> dict:
    nested_json = '{"z": [1.50, {"b": null, "a": "é\\n"}],  "x": 2}'
    exchange = make_tool_call("a", name="add", arguments=nested_json), result(
        "a", {"y": 1, "b": 2}
    )
    out_of_order = (
        result("b"),
        make_tool_call("b", "a"),
        ("user", "wait"),
        make_tool_call("a"),
    )
    rows = [
        *make_turn_rows(1, ("user", "hi"), *exchange),
        *make_turn_rows(2, *out_of_order, ("user", "ok"), result("a")),
        *make_turn_rows(
            3,
            make_tool_call("a", name="add"),
            make_tool_call("a", name="sub"),
            result("a"),
            result("a", 1),
        ),
        *make_turn_rows(
            4,
            make_tool_call("lone", "ghost"),
            result("stray"),
            ("tool_call", "{oops"),
            ("tool", None),
        ),
        *make_turn_rows(
            5,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("self", "self"),
            make_tool_call("after", "b"),
        ),
        *make_turn_rows(6, *make_shuffled_graph()),
        *[
            (7, 1, "user", "b"),
            (7, 1, "user", "a"),
            (7, 1, "user", "a"),
            (7, None, "user", "last"),
        ],
        *[(7, 0, None, None), (7, 2, "user", "long " * 200_000)],
        *make_turn_rows(None, result("a"), make_tool_call("a")) * 2,
        *make_turn_rows(
            8,
            ("tool_call", MALFORMED_DEPENDS_ON_CALL),
            make_tool_call("a"),
            ("tool", RESULT_WITHOUT_CONTENT),
            ("tool", RESULT_WITH_EXTRA_FIELDS),
        ),
    ]
    return {
        row.conv_id: row
        for row in format_conversations(make_turns_df(spark, rows), TOOLS).collect()
    }


def test_json_is_canonical_at_every_depth(records):
    assert records[1][1:] == (
        0,
        '{"messages":[{"content":"hi","role":"user"},{"role":"assistant","tool_call":{"arguments":'
        '{"x":2,"z":[1.5,{"a":"é\\n","b":null}]},"id":"a","name":"add"}},'
        '{"content":{"b":2,"y":1},"role":"tool","tool_call_id":"a"}]}',
        3,
        1,
        0,
    )
    for record in records.values():
        options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
        assert record.json == json.dumps(json.loads(record.json), **options)


def test_calls_follow_dependencies_and_results_follow_calls(records):
    assert outline(records[2]) == ["wait", "a(", "a)", "b(", "b)", "ok"]
    messages = json.loads(records[6].json)["messages"]
    completed_ids = set()
    for call_message, result_message in zip(messages[::2], messages[1::2], strict=True):
        assert call_message["tool_call"]["id"] == result_message["tool_call_id"]
        assert completed_ids >= set(call_message["tool_call"].get("depends_on", ()))
        completed_ids.add(result_message["tool_call_id"])
    assert len(completed_ids) == 20 and records[6].n_faulty == 0


def test_invalid_messages_are_retained_and_flagged(records):
    assert outline(records[3]) == [
        "a( $.x: required",
        "a)",
        "a) duplicate_result",
        "a( duplicate_id unknown_tool",
    ]
    assert outline(records[4]) == [
        "lone( no_result unknown_dependency",
        "stray) no_call",
        "{oops malformed_call",
        " malformed_result",
    ]


def test_preserves_all_message_fields(records):
    malformed_call, extras, _, no_content = json.loads(records[8].json)["messages"]
    assert (malformed_call["content"], malformed_call["errors"]) == (
        MALFORMED_DEPENDS_ON_CALL,
        ["malformed_call"],
    )
    assert (no_content["content"], no_content["errors"]) == (
        RESULT_WITHOUT_CONTENT,
        ["malformed_result"],
    )
    assert (extras["content"], extras["extra"]) == (
        None,
        {"is_error": True, "seconds": 2},
    )
    assert records[8].n_faulty == 2


def make_random_log(seed: int, cycles: bool) -> tuple[list, list, list]:
    """Generate calls with dependencies, results and user messages, with many tied turn numbers."""
    rng = random.Random(seed)
    ids = [f"c{n}" for n in range(8)]
    calls = [
        (
            rng.randrange(6),
            call_id,
            [dep for dep in ids[: 8 if cycles else n] if rng.random() < 0.25],
        )
        for n, call_id in enumerate(ids)
        if rng.random() < 0.9
    ]
    results = [(rng.randrange(6), call_id) for call_id in ids if rng.random() < 0.8]
    return calls, results, [(rng.randrange(6), text) for text in ("x", "y", "z")]


def reference_outline(calls: list, results: list, user_messages: list) -> list[str]:
    by_id = {call_id: (turn, deps) for turn, call_id, deps in calls}

    @cache
    def sort_key(call_id: str) -> tuple[int, int]:
        turn, deps = by_id[call_id]
        return max(
            [
                (turn, 0),
                *[(t, depth + 1) for t, depth in map(sort_key, by_id.keys() & deps)],
            ]
        )

    lines = [((turn, 0), "", text) for turn, text in user_messages]
    for _, call_id, deps in calls:
        result_error = " no_result" * all(
            call_id != result_id for _, result_id in results
        )
        dependency_error = " unknown_dependency" * bool(set(deps) - by_id.keys())
        lines.append(
            (sort_key(call_id), call_id, f"{call_id}({result_error}{dependency_error}")
        )
    for turn, call_id in results:
        key, error = (
            (sort_key(call_id), "") if call_id in by_id else ((turn, 0), " no_call")
        )
        lines.append((key, call_id, f"{call_id}){error}"))
    return [line for *_, line in sorted(lines)]


def test_in_row_and_join_ordering_match_reference_on_random_logs(spark, monkeypatch):
    logs = [make_random_log(seed, cycles=seed >= 40) for seed in range(60)]
    rows = []
    for conv_id, (calls, results, user_messages) in enumerate(logs):
        rows += [
            (conv_id, turn, *make_tool_call(call_id, *deps))
            for turn, call_id, deps in calls
        ]
        rows += [(conv_id, turn, *result(call_id)) for turn, call_id in results]
        rows += [(conv_id, turn, "user", text) for turn, text in user_messages]
    in_row_output = sorted(
        format_conversations(make_turns_df(spark, rows), TOOLS).collect()
    )
    assert list(map(outline, in_row_output[:40])) == [
        reference_outline(*log) for log in logs[:40]
    ]
    monkeypatch.setattr(call_order, "_NEEDS_PER_ROW", 0)
    assert (
        sorted(format_conversations(make_turns_df(spark, rows), TOOLS).collect())
        == in_row_output
    )


def test_long_reversed_chain_avoids_joins_and_keeps_calls_with_results(
    spark, monkeypatch
):
    monkeypatch.delattr(call_order, "_push_by_joins")
    chain = [
        make_tool_call("0"),
        *[make_tool_call(str(n), str(n - 1)) for n in range(1, 300)],
    ]
    rows = make_turn_rows(1, *reversed(chain), *map(result, map(str, range(300))))
    parts = sorted(
        format_conversations(make_turns_df(spark, rows), TOOLS, 75).collect()
    )
    assert [part.n_messages for part in parts] == [76, 74] * 4
    assert [line for part in parts for line in outline(part)] == [
        f"{n}{suffix}" for n in range(300) for suffix in "()"
    ]


def test_dependency_cycles_are_broken_and_flagged(records):
    lines = outline(records[5])
    assert [line.split("(")[0] for line in lines if "dependency_cycle" in line] == [
        "b",
        "self",
    ]
    assert len(lines) == 4 and lines[-1] == "after( no_result"


def test_edge_case_rows_are_ordered_deterministically(spark, records):
    assert outline(records[7]) == ["", "a", "b", "long " * 200_000, "last"]
    assert json.loads(records[7].json)["messages"][0]["role"] == "unknown"
    assert outline(records[None]) == ["a(", "a)"]
    assert format_conversations(make_turns_df(spark, []), TOOLS).collect() == []


def test_splits_long_conversation_into_bounded_parts_without_python_udfs(spark, capsys):
    rows = [(1, i // 100, "user", f"{i:03d}") for i in range(250)]
    formatted_df = format_conversations(
        make_turns_df(spark, [*rows, (2, 0, "user", "short")]), {}, 100
    )
    *parts, short_record = sorted(formatted_df.collect())
    assert [(part.part, part.n_messages) for part in parts] == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]
    assert [line for part in parts for line in outline(part)] == [
        row[3] for row in rows
    ]
    assert outline(short_record) == ["short"]
    formatted_df.explain()
    assert not any(map(capsys.readouterr().out.count, ("Python", "Pandas", "InArrow")))


def test_validates_all_supported_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "s": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"},
            "e": {"enum": ["1", True]},
            "list": {"type": "array", "items": {"required": ["k"], "type": "object"}},
        },
    }
    cases = {
        '{"n": 2.0, "s": "ab", "e": true, "list": [{"k": null}]}': [],
        '{"n": null}': [],
        '{"n": "3", "e": 1}': ["$.n: type", "$.e: enum"],
        '{"n": 0.5, "s": "b"}': [
            "$.n: type",
            "$.n: minimum",
            "$.s: minLength",
            "$.s: pattern",
        ],
        '{"n": 6, "s": "abcd"}': ["$.n: maximum", "$.s: maxLength"],
        '{"list": [{}, 1, {}]}': ["$.list[].k: required", "$.list[]: type"],
        '{"list": {}, "more": 1}': ["$: additionalProperties", "$.list: type"],
        "[1]": ["$: type"],
    }
    json_df = table(spark, "json string", zip(cases))
    assert (
        dict(
            json_df.select(
                "json", find_schema_violations(F.parse_json("json"), schema)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.parse_json("json"), {"oneOf": []})
