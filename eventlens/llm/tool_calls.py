"""Chat formatting of tool calls: link results to calls, order them, check arguments, write JSON.

Input is one row per message part: ``conv_id``, ``turn``, ``kind`` (text, call or result), ``call_id``,
``after`` (the call that a call builds on), ``name`` and ``body`` (text, arguments or result).

* A result joins the call of its ``call_id`` within the conversation. Of repeated calls with one
  identifier the earliest counts.
* A call comes after the one it builds on and after that one's results, and a result after its call.
  Other messages keep their turn. Chains of any length are resolved by pointer doubling, in as many rounds as the length has
  binary digits.
* Arguments must be a JSON object that fits the tool's schema. Schemas may use the keywords of
  ``CHECKS`` and ``NOTES``; others are refused at the start, so that no rule is passed over.

``problem`` says why a part is unusable: orphan (a result without call), cycle, unknown tool, not
json, or invalid. Text that standard JSON can't give back (NaN, numbers beyond a double, half a
surrogate pair, nesting beyond the parser's depth) is not json. Nothing is dropped: a repeated row
gives a repeated message. Null bodies count as empty text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import stored

#: JSON schema types and the Python types that json gives for them.
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def has_type(value: object, name: str) -> bool:
    if isinstance(value, bool):
        return name == "boolean"
    return isinstance(value, TYPES[name]) or name == "integer" and isinstance(value, float) and value.is_integer()


def same(a: object, b: object) -> bool:
    """Equality of JSON values: 1 is 1.0 but not true."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(v, b[k]) for k, v in a.items())
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def _on(kind: str, check: Callable[[object, object], bool]) -> Callable[[object, object, dict], bool]:
    """A check that concerns values of one type only."""
    return lambda value, limit, schema: not has_type(value, kind) or check(value, limit)


def _others_fit(value: object, rule: dict | bool, schema: dict) -> bool:
    known = schema.get("properties", {})
    return not isinstance(value, dict) or all(fits(v, rule) for k, v in value.items() if k not in known)


#: What each supported keyword demands of (value, the keyword's own value, the whole schema).
CHECKS: dict[str, Callable[[object, object, dict], bool]] = {
    "type": lambda v, names, _: any(has_type(v, n) for n in ([names] if isinstance(names, str) else names)),
    "enum": lambda v, options, _: any(same(v, o) for o in options),
    "const": lambda v, only, _: same(v, only),
    "minimum": _on("number", lambda v, x: v >= x),
    "maximum": _on("number", lambda v, x: v <= x),
    "exclusiveMinimum": _on("number", lambda v, x: v > x),
    "exclusiveMaximum": _on("number", lambda v, x: v < x),
    "minLength": _on("string", lambda v, n: len(v) >= n),
    "maxLength": _on("string", lambda v, n: len(v) <= n),
    "pattern": _on("string", lambda v, p: re.search(p, v) is not None),
    "minItems": _on("array", lambda v, n: len(v) >= n),
    "maxItems": _on("array", lambda v, n: len(v) <= n),
    "items": _on("array", lambda v, rule: all(fits(x, rule) for x in v)),
    "required": _on("object", lambda v, names: all(n in v for n in names)),
    "properties": _on("object", lambda v, rules: all(fits(v[k], r) for k, r in rules.items() if k in v)),
    "additionalProperties": _others_fit,
    "anyOf": lambda v, rules, _: any(fits(v, r) for r in rules),
    "allOf": lambda v, rules, _: all(fits(v, r) for r in rules),
    "oneOf": lambda v, rules, _: sum(fits(v, r) for r in rules) == 1,
    "not": lambda v, rule, _: not fits(v, rule),
}
#: Keywords that describe and demand nothing.
NOTES = frozenset(["title", "description", "default", "examples", "$schema", "$id", "$comment"])


def fits(value: object, schema: dict | bool) -> bool:
    """Whether a value meets every keyword of a JSON schema; true and false accept all and nothing."""
    return schema if isinstance(schema, bool) else all(CHECKS[k](value, x, schema) for k, x in schema.items() if k not in NOTES)


def refuse_unknown_keywords(schema: dict | bool) -> None:
    """Raises ValueError if the schema, or one within it, has a keyword that would not be checked."""
    if isinstance(schema, bool):
        return
    unknown = schema.keys() - CHECKS.keys() - NOTES
    if unknown:
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    inner = [schema[k] for k in ("items", "additionalProperties", "not") if k in schema]
    for part in [*inner, *schema.get("properties", {}).values(), *(s for k in ("anyOf", "allOf", "oneOf") for s in schema.get(k, []))]:
        refuse_unknown_keywords(part)


def canonical(value: object) -> str:
    """JSON with sorted keys and no spare white space; ValueError for what JSON or UTF-8 can't hold."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def ordered_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """(conv_id, call_id, name, position, depth, cycle) of each call.

    ``position`` is the latest turn among the call, all it builds on and their results; ``depth`` is how
    many calls it builds on.
    """
    answers = results.groupBy("conv_id", "call_id").agg(F.max("turn").alias("answered"))
    first = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "after", "name")).alias("c"))
    state = stored(first.join(answers, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", "c.name", F.col("c.after").alias("to"), F.col("c.turn").alias("position"), "answered", F.col("c.after").isNotNull().cast("long").alias("depth")))
    known = state.count()
    span = 1
    while span <= 2 * known and state.filter("to is not null").limit(1).count():
        far = state.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("next"), F.greatest("position", "answered").alias("p"), F.col("depth").alias("d"))
        moving = state.filter("to is not null").join(far, ["conv_id", "to"], "left").select(
            "conv_id", "call_id", "name", F.col("next").alias("to"), F.greatest("position", "p").alias("position"), "answered",
            (F.col("depth") + F.coalesce("d", F.lit(0))).alias("depth"))
        state = stored(state.filter("to is null").unionByName(moving))
        span *= 2
    return state.select("conv_id", "call_id", "name", "position", "depth", F.col("to").isNotNull().alias("cycle"))


def format_tool_calls(parts: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per part: ``conv_id``, ``turn``, ``position``, ``depth``, ``step``, ``message``, ``problem``.

    Sorting a conversation by position, depth, step and turn gives its messages in a valid order.
    ``message`` is canonical JSON; ``step`` is 0 for texts, 1 for calls and 2 for results.
    """
    for schema in schemas.values():
        refuse_unknown_keywords(schema)
    known = parts.filter("conv_id is not null and call_id is not null")
    calls = ordered_calls(known.filter("kind = 'call'"), known.filter("kind = 'result'")).select(
        F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), F.col("name").alias("_name"), F.col("position").alias("_position"), "depth", "cycle")
    linked = parts.join(calls, (parts["conv_id"] == calls["_conv"]) & (parts["call_id"] == calls["_call"]) & (parts["kind"] != "text"), "left")
    rows = linked.select("conv_id", "turn", "kind", "call_id", F.coalesce("name", "_name").alias("name"), "body",
                         F.greatest("turn", "_position").alias("position"), F.coalesce("depth", F.lit(0)).alias("depth"),
                         F.expr("case kind when 'call' then 1 when 'result' then 2 else 0 end").alias("step"),
                         F.when((F.col("kind") == "result") & F.col("_call").isNull(), "orphan").when(F.col("cycle"), "cycle").alias("problem"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages, problems = [], []
            for kind, call_id, name, body, problem in zip(*(batch.column(c).to_pylist() for c in ("kind", "call_id", "name", "body", "problem")), strict=True):
                message = {"type": kind, "content": body or ""}
                if kind == "call":
                    try:
                        arguments = json.loads(body or "")
                        canonical([arguments])  # as deep as it will be in the message
                        valid = name not in schemas or isinstance(arguments, dict) and fits(arguments, schemas[name])
                    except (ValueError, RecursionError):
                        arguments, problem = body or "", problem or "not json"
                    else:
                        problem = problem or ("unknown tool" if name not in schemas else None if valid else "invalid")
                    message = {"type": kind, "id": call_id, "name": name, "arguments": arguments}
                elif kind == "result":
                    message |= {"id": call_id, "name": name}
                messages.append(canonical(message))
                problems.append(problem)
            keep = ["conv_id", "turn", "position", "depth", "step"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(messages, pa.string()), pa.array(problems, pa.string())], [*keep, "message", "problem"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(write, f"conv_id {types['conv_id']}, turn {types['turn']}, position {types['position']}, depth {types['depth']}, step int, message string, problem string")
