"""The top-level fields of JSON objects, with the type and the text of each value, or with its shape.

Single quotes may stand for double ones, and a field that is sent twice has its last value.

The shape of a value is its type with all that lies inside lists and objects.  Shapes of many values
are united by :func:`united_type`.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.session import ship_by_value

FIELDS = "array<struct<field: string, kind: string, text: string>>"
_QUOTED = re.compile(r""""(?:[^"\\]|\\.)*"|'((?:[^'\\]|\\.)*)'""", re.DOTALL)


class _Number(str):
    """A number as it was sent."""


def _no_number(name: str):
    raise ValueError(f"{name} is no JSON")


def _double_quoted(text: str) -> str:
    def one(match: re.Match) -> str:
        inner = match[1]
        if inner is None:
            return match[0]
        return '"' + re.sub(r'\\(.)|"', lambda m: '\\"' if m[0] == '"' else "'" if m[1] == "'" else m[0], inner) + '"'

    return _QUOTED.sub(one, text)


def parse_object(text: str | None) -> dict | None:
    """The JSON object that a text holds, with numbers as :class:`_Number`, or None."""
    for attempt in (lambda t: t, _double_quoted):
        try:
            value = json.loads(attempt(text or ""), parse_int=_Number, parse_float=_Number, parse_constant=_no_number)
            return value if isinstance(value, dict) else None
        except (ValueError, RecursionError):
            pass
    return None


def written(value) -> str:
    """A value as JSON without white space."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{written(k)}:{written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(written, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def kind_of(value) -> str:
    """The column type that fits a value; ``json`` where none does."""
    if isinstance(value, _Number):
        whole = value.lstrip("-").isdigit() and -(1 << 63) <= int(value) < 1 << 63
        return "bigint" if whole else "double"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list) and all(isinstance(v, str) and not isinstance(v, _Number) for v in value):
        return "array<string>"
    return "json"


def fields_of(text: str | None) -> list[dict] | None:
    found = parse_object(text)
    return None if found is None else [
        {"field": name, "kind": kind_of(v), "text": str(v) if isinstance(v, str) else written(v)}
        for name, v in found.items() if v is not None]


def column_type(kinds: set[str]) -> str:
    """The type of a column whose values have these kinds."""
    if len(kinds) == 1 and "json" not in kinds:
        return next(iter(kinds))
    return "double" if kinds == {"bigint", "double"} else "string"


def json_fields(value: Column | str) -> Column:
    """``field, kind, text`` of every field of a JSON object that is not null; null if the value is no object."""
    ship_by_value(sys.modules[__name__])
    kind = pa.list_(pa.struct([("field", pa.string()), ("kind", pa.string()), ("text", pa.string())]))

    @F.arrow_udf(FIELDS)
    def parse(values: pa.Array) -> pa.Array:
        return pa.array([fields_of(v) for v in values.to_pylist()], kind)

    return parse(value)


SHAPES = "array<struct<field: string, shape: string>>"
CORRUPT = "_corrupt_record"


def shape_of(value):
    """The name of a scalar's type, a list with the shape of all elements, or an object with those of its fields."""
    if isinstance(value, dict):
        return {name: shape_of(v) for name, v in value.items()}
    if isinstance(value, list):
        return [united([shape_of(v) for v in value])]
    return None if value is None else kind_of(value)


def united(shapes: list):
    """The shape that fits all values of the given shapes; None for nulls alone."""
    found = [s for s in shapes if s is not None]
    if not found:
        return None
    if all(isinstance(s, dict) for s in found):
        return {name: united([s.get(name) for s in found]) for name in {n for s in found for n in s}}
    if all(isinstance(s, list) for s in found):
        return [united([s[0] for s in found])]
    if all(isinstance(s, str) for s in found):
        return column_type(set(found))
    return "string"


def type_name(shape) -> str:
    if isinstance(shape, dict):
        return "struct<" + ",".join(f"{name}:{type_name(shape[name])}" for name in sorted(shape)) + ">"
    return f"array<{type_name(shape[0])}>" if isinstance(shape, list) else shape or "string"


def json_shapes(value: Column | str) -> Column:
    """``field, shape`` of every field; text that is no JSON object has the one field ``_corrupt_record``."""
    ship_by_value(sys.modules[__name__])
    kind = pa.list_(pa.struct([("field", pa.string()), ("shape", pa.string())]))

    def shapes(text: str | None) -> list[dict]:
        found = parse_object(text)
        if found is None:
            return [{"field": CORRUPT, "shape": '"string"'}] if text and text.strip() else []
        return [{"field": name, "shape": json.dumps(shape_of(v), sort_keys=True)} for name, v in found.items()]

    @F.arrow_udf(SHAPES)
    def parse(values: pa.Array) -> pa.Array:
        return pa.array([shapes(v) for v in values.to_pylist()], kind)

    return parse(value)


def united_type(shapes: Column | str) -> Column:
    """The type that fits all values, from the list of their different shapes."""
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("string")
    def unite(values: pa.Array) -> pa.Array:
        return pa.array([type_name(united([json.loads(s) for s in own])) for own in values.to_pylist()], pa.string())

    return unite(shapes)
