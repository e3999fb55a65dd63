"""Strict parsing, canonical serialisation and schema validation of JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

# JSON Schema types, and the keywords for numeric and length constraints.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_COMBINATORS = {"allOf": all, "anyOf": any, "oneOf": lambda results: sum(results) == 1}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_DEFINITIONS = ("$defs", "definitions")
_KEYWORDS = {
    "$ref",
    *_DEFINITIONS,
    *_STRUCTURAL_KEYWORDS,
    *_BOUNDS,
    *_COMBINATORS,
    *_ANNOTATIONS,
}

_MAX_NESTING_DEPTH = 100


def parse(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers regardless of notation.

    Raises ``ValueError`` for malformed JSON and for input with no canonical form: duplicate keys,
    non-finite numbers, lone surrogates, or more than 100 levels of nesting.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_build_object,
            parse_float=_number,
            parse_constant=_number,
        )
    except RecursionError:
        raise ValueError("the value is nested too deeply") from None
    level = [value]
    for _ in range(_MAX_NESTING_DEPTH):
        if not (level := [child for parent in level for child in children(parent)]):
            to_canonical_json(value).encode()
            return value
    raise ValueError("the value is nested too deeply")


def to_canonical_json(value: Any) -> str:
    """Serialise a value as canonical JSON: keys sorted by code point, no extra whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def children(value: Any) -> list:
    """Return an object's values, an array's items, or an empty list for a scalar."""
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )


def check_schema(schema: Schema, root: Schema | None = None) -> None:
    """Raise ``ValueError`` if the schema uses features that ``iter_violations`` does not support.

    A ``$ref`` may point to the ``root`` schema or one of its definitions. Recursion through properties or
    array items is allowed, as in a tree, but reference cycles that apply to the same value are rejected.
    """
    if isinstance(schema, bool):
        return
    root = root or schema
    if unsupported := {*schema} - _KEYWORDS | {*_type_names(schema)} - {*_TYPES}:
        raise ValueError(f"unsupported in a schema: {', '.join(sorted(unsupported))}")
    _check_references(schema, root, ())
    element_schemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    named_schemas = [
        child
        for keyword in ("properties", *_DEFINITIONS)
        for child in schema.get(keyword, {}).values()
    ]
    for child in (*element_schemas, *_combinator_subschemas(schema), *named_schemas):
        check_schema(child, root)


def iter_violations(
    value: Any, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield the path and failing keyword of each schema violation. ``...`` satisfies any schema except ``False``."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or value is ...:
        return
    root = root or schema
    yield from (
        f"{path} {keyword}"
        for keyword in schema
        if not _satisfies(value, keyword, schema, root)
    )
    if "$ref" in schema:
        yield from iter_violations(
            value, _resolve_reference(schema["$ref"], root), path, root
        )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]", root
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", [])
            if name not in value
        )
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                value[name], property_schema, f"{path}.{name}", root
            )


def _resolve_reference(reference: str, root: Mapping[str, Any]) -> Schema:
    match reference.split("/"):
        case ["#"]:
            return root
        case ["#", section, name] if section in _DEFINITIONS and name in root.get(
            section, {}
        ):
            return root[section][name]
    raise ValueError(f"unsupported in a schema: $ref to {reference}")


def _check_references(
    schema: Schema, root: Mapping[str, Any], visited: tuple[str, ...]
) -> None:
    """Resolve the references that apply to the same value and raise ``ValueError`` on a cycle."""
    if isinstance(schema, bool):
        return
    if (reference := schema.get("$ref")) is not None:
        if reference in visited:
            raise ValueError(f"the $ref to {reference} leads back to itself")
        _check_references(
            _resolve_reference(reference, root), root, (*visited, reference)
        )
    for subschema in _combinator_subschemas(schema):
        _check_references(subschema, root, visited)


def _combinator_subschemas(schema: Mapping[str, Any]) -> list[Schema]:
    return [
        subschema for keyword in _COMBINATORS for subschema in schema.get(keyword, [])
    ]


def _satisfies(
    value: Any, keyword: str, schema: Mapping[str, Any], root: Mapping[str, Any]
) -> bool:
    constraint = schema[keyword]
    if keyword == "type":
        return any(type(value) in _TYPES[name] for name in _type_names(schema))
    if keyword in ("enum", "const"):
        options = constraint if keyword == "enum" else [constraint]
        return any(
            value == option and isinstance(value, bool) == isinstance(option, bool)
            for option in options
        )
    if keyword == "pattern":
        return not isinstance(value, str) or bool(re.search(constraint, value))
    if keyword in _BOUNDS:
        kind, compare = _BOUNDS[keyword]
        return type(value) not in _TYPES[kind] or compare(
            value if kind == "number" else len(value), constraint
        )
    if keyword in _COMBINATORS:
        return _COMBINATORS[keyword](
            not any(iter_violations(value, subschema, root=root))
            for subschema in constraint
        )
    return True


def _type_names(schema: Mapping[str, Any]) -> list[str]:
    names = schema.get("type", [])
    return [names] if isinstance(names, str) else names


def _build_object(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) < 1e21 else number
