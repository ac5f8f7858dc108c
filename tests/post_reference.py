"""A plain-Python post decoder that walks the post schema, used as a
brute-force reference for the Spark decoder."""

from __future__ import annotations

import json

from pyspark.sql import types as T


class Mismatch(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def conform(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        bits = 63 if isinstance(dtype, T.LongType) else 31
        if isinstance(value, bool) or not isinstance(value, int) or not -(2 ** bits) <= value < 2 ** bits:
            raise Mismatch
        return value
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise Mismatch
        return float(value)
    if isinstance(dtype, T.BooleanType):
        if not isinstance(value, bool):
            raise Mismatch
        return value
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            raise Mismatch
        return {f.name: conform(value.get(f.name), f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            raise Mismatch
        return [conform(x, dtype.elementType) for x in value]
    if isinstance(dtype, T.MapType):
        if not isinstance(value, dict):
            raise Mismatch
        return {k: conform(v, dtype.valueType) for k, v in value.items()}
    raise TypeError(dtype)


def decode(raw: bytes | None, schema: T.StructType):
    """(post dict or None, reason or None)."""
    if raw is None:
        return None, "null_value"
    try:
        obj = json.loads(bytes(raw).decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None, "invalid_json"
    if not isinstance(obj, dict):
        return None, "invalid_json"
    try:
        return conform(obj, schema), None
    except Mismatch:
        return None, "type_mismatch"
