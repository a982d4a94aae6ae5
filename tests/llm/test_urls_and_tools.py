"""URL verdicts and tool-call formatting on small made-up rows."""

from __future__ import annotations

import json

import pytest

from eventlens.llm import tool_calls, url_filter


def test_longest_rule_decides_and_the_model_judges_the_rest(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    good = [(f"https://site{k}.example.com/en/{k}", 0) for k in range(300)]
    bad = [(f"http://cheap-{k}-win-now.example.com/x?a={k}&b=1&c=22", 1) for k in range(300)]
    labelled = spark.createDataFrame(good + bad, "url string, label int")
    urls = ["http://A.Example.NET/en/1?x#y", "http://example.net/de/", "http://example.net", None, "no address", "http://cheap-9-win-now.example.com/x?a=3&b=1&c=22",
            "https://site5.example.com/en/77", "http://examplenet/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages, rules, labelled).collect()}
    assert [got[k].rule for k in range(8)] == ["example.net/en/", "net/", None, None, None, None, None, None]
    assert (got[0].host, got[0].path, got[0].verdict, got[1].verdict) == ("a.example.net", "/en/1", "allow", "block")
    assert (got[3].host, got[3].path, got[5].verdict, got[6].verdict) == ("", "", "block", "allow")
    assert url_filter.judge(pages, rules, labelled.limit(0)).count() == 8


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schema = {"look": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}}
    rows = [(1, 0, "text", None, None, None, None), (1, 1, "call", "b", "a", "look", '{"q": "x", "a": 1}'), (1, 2, "call", "a", None, "look", '{"q": 5}'),
            (1, 3, "result", "b", None, None, "found"), (1, 4, "result", "z", None, None, "lost"), (1, 5, "call", "c", "d", "look", "oops"),
            (1, 6, "call", "d", "c", "other", "{}")]
    parts = spark.createDataFrame(rows, "conv_id long, turn long, kind string, call_id string, after string, name string, body string")
    got = tool_calls.format_tool_calls(parts, schema).orderBy("position", "depth", "step", "turn").collect()
    assert [r.turn for r in got][:4] == [0, 2, 1, 3]
    assert {r.turn: r.problem for r in got} == {0: None, 1: None, 2: "invalid", 3: None, 4: "orphan", 5: "cycle", 6: "cycle"}
    assert got[2].message == '{"arguments":{"a":1,"q":"x"},"id":"b","name":"look","type":"call"}'
    assert json.loads(got[3].message)["name"] == "look"
    assert tool_calls.format_tool_calls(parts.limit(0), schema).count() == 0


@pytest.mark.parametrize("schema, good, bad", [
    ({"type": ["integer", "null"]}, [1, 2.0, None], [True, 1.5, "1"]),
    ({"enum": [1, [False]]}, [1, 1.0, [False]], [True, [0]]),
    ({"type": "number", "minimum": 1, "exclusiveMaximum": 3}, [1, 2.9], [0, 3]),
    ({"pattern": "^a", "maxLength": 2}, ["a", "ab", 7], ["b", "abc"]),
    ({"items": {"type": "string"}, "minItems": 1}, [["x"]], [[], [1]]),
    ({"properties": {"a": {"const": 1}}, "additionalProperties": {"type": "string"}}, [{"a": 1, "b": "x"}], [{"a": 2}, {"b": 1}]),
    ({"anyOf": [{"type": "string"}, {"minimum": 5}], "not": {"const": "no"}}, ["yes", 6], ["no", 4]),
    ({"oneOf": [{"minimum": 1}, {"minimum": 5}]}, [2], [0, 6]),
])
def test_schema_keywords(schema, good, bad):
    assert all(tool_calls.fits(v, schema) for v in good) and not any(tool_calls.fits(v, schema) for v in bad)


def test_odd_json_is_a_problem_and_not_a_failure(spark):
    # Made-up argument texts that JSON parsers disagree on.
    bodies = [r'{"q": "\ud800"}', "[" * 200_000, '{"q": ' * 50_000, '{"q": NaN}', '{"q": 1e999}', "", None, '{"q": 1}', '{"q": ' + "9" * 5000 + "}"]
    parts = spark.createDataFrame([(1, k, "call", str(k), None, "look", b) for k, b in enumerate(bodies)],
                                  "conv_id long, turn long, kind string, call_id string, after string, name string, body string")
    got = {r.turn: r for r in tool_calls.format_tool_calls(parts, {"look": {}}).collect()}
    assert [got[k].problem for k in range(len(bodies))] == ["not json"] * 7 + [None, "not json"]
    assert all(json.loads(r.message)["arguments"] == (bodies[k] or "") for k, r in got.items() if r.problem)
    with pytest.raises(ValueError, match="multipleOf"):
        tool_calls.format_tool_calls(parts, {"look": {"properties": {"q": {"multipleOf": 2}}}})


def test_results_come_before_the_calls_that_build_on_them(spark):
    rows = [(1, 1, "call", "a", None), (1, 2, "call", "b", "a"), (1, 3, "call", "c", "b"), (1, 4, "result", "b", None), (1, 5, "result", "a", None), (1, 6, "result", "c", None)]
    parts = spark.createDataFrame([(*r, "look", "{}") for r in rows], "conv_id long, turn long, kind string, call_id string, after string, name string, body string")
    got = tool_calls.format_tool_calls(parts, {"look": {}}).orderBy("position", "depth", "step", "turn").collect()
    assert [r.turn for r in got] == [1, 5, 2, 4, 3, 6]
