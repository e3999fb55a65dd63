"""Format tool-calling conversations: link calls to results, sort and validate them, and render canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may include ``tool_calls``, an array of ``id``,
``name`` and ``arguments`` as JSON text. A message with the role ``tool`` is the result of the call identified
by its ``tool_call_id``. An argument of the form ``{"$result": id}`` references the result of another call.
"""

import json
from collections.abc import Mapping
from contextlib import suppress
from functools import partial, reduce
from graphlib import CycleError, TopologicalSorter
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    expr,
    floor,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pairplay import limits
from pairplay.functions.expressions import named_columns
from pairplay.llm import json_values
from pairplay.llm.batches import Batches, to_record_batch
from pairplay.llm.json_values import Schema
from pairplay.skew import skew_join
from pairplay.sources.scratch import stage

_REFERENCE_KEY = "$result"
_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"

# Sort messages by turn, nulls last, breaking ties by content hash.
_MESSAGE_SORT_KEY = "struct(turn IS NULL AS lacks_turn, turn, message)"

# Shared schema of the fact rows that are aggregated into a transcript. Each row sets one of the last four
# fields: message content (``said``), a call, a dependency (``need``) or a result.
_FACT_FIELDS = {
    "position": "int",
    "said": "struct<role: string, text: string, tool_call_id: string, stray: string>",
    "call": "struct<id: string, name: string, arguments: string, problems: array<string>, is_first: boolean>",
    "need": "struct<id: string, sibling: int, fault: string>",
    "result": "struct<text: string>",
}

_TRANSCRIPT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "part"), pa.int64()),
        "json": pa.string(),
        **dict.fromkeys(("n_messages", "n_calls", "n_linked"), pa.int64()),
        "valid": pa.bool_(),
        "problems": pa.list_(pa.string()),
    }
)


def build_transcripts(
    messages: DataFrame, tools: Mapping[str, Schema], turns_per_part: int = 1024
) -> DataFrame:
    """Render each conversation as a canonical ``json`` object, with its counts and a ``valid`` flag.

    A message's calls are sorted after their dependencies and otherwise keep their order. Their results
    follow in the same order, wherever they were logged. ``tools`` maps each tool to the JSON Schema of its
    arguments. Identical rows are deduplicated, and nothing else is dropped: validation errors are listed in
    ``problems``. If calls or results share an id within a conversation, only the first is linked.

    To bound row and task size, a conversation is split into a new ``part`` every ``turns_per_part`` turn
    numbers, and a part with very many tied turns is split across several rows. A call is never separated
    from its result.

    Null text becomes JSON null. A null role or turn is reported as a problem, and messages without a turn
    get a null ``part``. A null ``conv_id`` is treated as a regular conversation. The two tool columns are
    optional, extra columns are ignored, and an empty table produces no rows.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    messages = _select_message_columns(messages)
    section = {
        "section": struct(
            "conv_id", floor(col("place.turn") / turns_per_part).alias("part")
        )
    }
    sizes = (
        messages.withColumns(section).groupBy(to_json("section").alias("key")).count()
    )
    hot_keys = stage(
        sizes.selectExpr(
            "key", f"ceil(count / {limits.ROWS_PER_GROUP}) AS pieces"
        ).where("pieces > 1")
    )

    facts = (
        _build_facts(messages, tools)
        .withColumns(section)
        .withColumn("key", to_json("section"))
    )
    salt = pmod(xxhash64("place.message"), col("pieces"))
    grouped = skew_join(facts, hot_keys, "key", "left").groupBy("section", salt)
    grouped = grouped.agg(
        array_sort(collect_set(struct("place", *_FACT_FIELDS))).alias("facts")
    )
    return grouped.select("section.*", "facts").mapInArrow(
        _render_batches, from_arrow_schema(_TRANSCRIPT_SCHEMA)
    )


def _select_message_columns(messages: DataFrame) -> DataFrame:
    """Select and cast the message columns and add the sort key ``place``. Calls on tool results are ignored."""
    defaults = {"tool_calls": lit(None).cast(_CALLS_TYPE), "tool_call_id": lit(None)}
    messages = messages.withColumns(
        {
            name: default
            for name, default in defaults.items()
            if name not in messages.columns
        }
    )
    calls = "transform(tool_calls, call -> struct(call.id, call.name, call.arguments))"
    normalized = messages.selectExpr(
        "bigint(conv_id)",
        "bigint(turn)",
        "string(role)",
        "string(text)",
        f"CAST(IF(role <=> 'tool', NULL, {calls}) AS {_CALLS_TYPE}) AS tool_calls",
        "string(tool_call_id)",
    )
    return normalized.withColumn(
        "message", unhex(md5(to_json(struct("*"))))
    ).withColumn("place", expr(_MESSAGE_SORT_KEY))


def _join_key(call_id_column: str) -> Column:
    """Build a composite join key, since a call id is only unique within its conversation."""
    return to_json(array(col("conv_id").cast("string"), call_id_column)).alias("link")


def _build_facts(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Join calls, results and dependencies by call id. A linked result inherits its call's sort key, ``place``."""
    calls = messages.selectExpr(
        "conv_id", "place", "posexplode(tool_calls) AS (position, call)"
    )
    calls = stage(
        calls.select(
            "*",
            _join_key("call.id"),
            _validate_call_column(tools, col("call")).alias("inspected"),
        )
    )
    results = messages.where("role <=> 'tool'").select("*", _join_key("tool_call_id"))
    dependencies = calls.selectExpr(
        "conv_id", "place", "position", "explode(inspected.needs) AS id"
    ).select("*", _join_key("id"))

    # Deduplicate both sides by join key first, so duplicate ids cannot cause join fan-out.
    first_calls = (
        calls.where("call.id IS NOT NULL")
        .groupBy("link")
        .agg(*named_columns(caller="min(struct(place, position))"))
    )
    first_results = results.groupBy("link").agg(*named_columns(answer="min(place)"))
    links = stage(first_calls.hint("shuffle_hash").join(first_results, "link", "left"))

    message_template = "struct(role, text, tool_call_id, {} AS stray)"
    unmatched_result = message_template.format(
        "IF(answer IS NULL, 'orphan_result', 'duplicate_result')"
    )
    is_first = "caller = struct(place, position)"
    dependency_error = "CASE WHEN caller IS NULL THEN 'unknown' WHEN caller.place > place THEN 'later' END"
    fact_dfs = [
        _as_facts(
            messages.where("NOT role <=> 'tool'"),
            position="NULL",
            said=message_template.format("NULL"),
        ),
        _as_facts(
            skew_join(calls, links.drop("answer"), "link", "left"),
            call=f"struct(call.id, call.name, inspected.arguments, inspected.problems, {is_first})",
        ),
        _as_facts(
            skew_join(dependencies, links.drop("answer"), "link", "left"),
            need=f"struct(id, IF(caller.place = place, caller.position, NULL), {dependency_error})",
        ),
        _as_facts(
            skew_join(results, links, "link", "left"),
            place="IF(answer = place, caller.place, place)",
            position="IF(answer = place, caller.position, NULL)",
            result="IF(answer = place, struct(text), NULL)",
            said=f"IF(answer = place, NULL, {unmatched_result})",
        ),
    ]
    return reduce(DataFrame.union, fact_dfs)


def _as_facts(
    df: DataFrame, place: str = "place", position: str = "position", **fields: str
) -> DataFrame:
    values = {"position": position, **fields}
    cast_exprs = [
        f"CAST({values.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in _FACT_FIELDS.items()
    ]
    return df.selectExpr("conv_id", f"{place} AS place", *cast_exprs)


def _validate_call_column(tools: Mapping[str, Schema], call: Column) -> Column:
    """Return a struct of the call's canonical ``arguments``, its ``problems`` and its dependency ids (``needs``)."""
    return_type = pa.struct(
        {
            "arguments": pa.string(),
            "problems": pa.list_(pa.string()),
            "needs": pa.list_(pa.string()),
        }
    )

    @arrow_udf(from_arrow_schema(pa.schema(return_type)))
    def validate_calls(calls: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_validate_call, tools), calls.to_pylist()), return_type
        )

    return validate_calls(call)


def _validate_call(
    tools: Mapping[str, Schema], call: dict
) -> tuple[str, list[str], list[str]]:
    """Validate one call. Missing arguments default to an empty object, and malformed JSON is kept as a string."""
    problems = [] if call["name"] in tools else ["unknown_tool"]
    dependency_ids = set()
    try:
        arguments = json_values.parse(call["arguments"] or "{}")
    except ValueError:
        return (
            json_values.to_canonical_json(call["arguments"]),
            [*problems, "malformed_arguments"],
            [],
        )
    violations = json_values.iter_violations(
        _replace_references(arguments, dependency_ids), tools.get(call["name"], True)
    )
    try:
        problems += [f"invalid_arguments {violation}" for violation in violations]
    except RecursionError:
        problems.append("arguments_too_deep")
    return json_values.to_canonical_json(arguments), problems, sorted(dependency_ids)


def _replace_references(value: Any, dependency_ids: set[str]) -> Any:
    """Replace each result reference with ``...``, as its value is not known yet, and add its id to ``dependency_ids``."""
    if (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(_REFERENCE_KEY), str)
    ):
        dependency_ids.add(value[_REFERENCE_KEY])
        return ...
    if isinstance(value, dict):
        return {
            name: _replace_references(member, dependency_ids)
            for name, member in value.items()
        }
    return (
        [_replace_references(item, dependency_ids) for item in value]
        if isinstance(value, list)
        else value
    )


def _render_batches(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(max_chunksize=64):
            yield to_record_batch(
                [_render_transcript(**row) for row in chunk.to_pylist()],
                _TRANSCRIPT_SCHEMA,
            )


def _render_transcript(
    conv_id: int | None, part: int | None, facts: list[dict]
) -> tuple:
    messages = []
    problems = []
    n_calls = 0
    n_linked = 0
    for _, message_facts in groupby(facts, itemgetter("place")):
        message, *results = _render_exchange(list(message_facts), problems)
        messages += [message, *results]
        n_calls = n_calls + len(message.get("tool_calls", ()))
        n_linked = n_linked + len(results)
    text = json_values.to_canonical_json({"messages": messages})
    return conv_id, part, text, len(messages), n_calls, n_linked, not problems, problems


def _render_exchange(facts: list[dict], problems: list[str]) -> list[dict]:
    """Render a message followed by the results of its calls, appending validation errors to ``problems``."""
    payload = facts[0]["said"]
    turn = facts[0]["place"]["turn"]
    problems += [
        f"missing_{name}"
        for name, value in (("role", payload["role"]), ("turn", turn))
        if value is None
    ]
    message = {"role": payload["role"], "content": payload["text"]}
    results = []
    if payload["stray"]:
        message["tool_call_id"] = payload["tool_call_id"]
        problems.append(f"{payload['tool_call_id'] or '?'}: {payload['stray']}")

    def get_facts(fact_type: str) -> list[dict]:
        return [
            {"position": fact["position"], **fact[fact_type]}
            for fact in facts
            if fact[fact_type]
        ]

    results_by_position = {
        result["position"]: result["text"] for result in get_facts("result")
    }
    for call in _sort_topologically(get_facts("call"), get_facts("need")):
        entry = {
            "id": call["id"],
            "name": call["name"],
            "arguments": json.loads(call["arguments"]),
        }
        message.setdefault("tool_calls", []).append(entry)
        if call["position"] in results_by_position:
            content = results_by_position[call["position"]]
            results.append(
                {
                    "role": "tool",
                    "tool_call_id": call["id"],
                    "name": call["name"],
                    "content": content,
                }
            )
        else:
            error_codes = {
                None: "missing_call_id",
                False: "duplicate_call_id",
                True: "missing_result",
            }
            call["problems"].append(error_codes[call["is_first"]])
        problems += [
            f"{call['id'] or '?'}: {problem}" for problem in sorted(call["problems"])
        ]
    return [message, *results]


def _sort_topologically(calls: list[dict], dependencies: list[dict]) -> list[dict]:
    """Sort one message's calls topologically and record invalid dependencies. Calls blocked by a cycle come last."""
    pending = {call["position"]: call for call in calls}
    graph = TopologicalSorter(dict.fromkeys(pending, ()))
    for dependency in dependencies:
        if dependency["fault"]:
            pending[dependency["position"]]["problems"].append(
                f"{dependency['fault']}_dependency {dependency['id']}"
            )
        elif dependency["sibling"] is not None:
            graph.add(dependency["position"], dependency["sibling"])

    with suppress(CycleError):
        graph.prepare()
    ordered = []
    while ready := sorted(graph.get_ready()):
        ordered += [pending.pop(position) for position in ready]
        graph.done(*ready)
    for call in pending.values():
        call["problems"].append("dependency_cycle")
    return ordered + [pending[position] for position in sorted(pending)]
