"""Decoding of JSON message values with a fixed field list.

A field is read as a double only when the JSON value under its exact key is a
number (NaN and Infinity included). Strings, booleans, arrays and objects give
null for that field alone; text that is not a JSON object gives nulls for all
fields. Key order and unknown keys do not matter, and keys are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parse options: non-numeric numbers (NaN, Infinity) are JSON numbers here.
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def value_text(value: Column) -> Column:
    """A message payload as UTF-8 text; binary payloads are cast, text passes through."""
    return value.cast("string")


def double_struct_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.DoubleType(), True) for f in fields])


def json_doubles(text: Column, fields: list[str]) -> Column:
    """A struct of nullable doubles, one per field, read from JSON text."""
    return F.from_json(text, double_struct_schema(fields), JSON_OPTIONS)


def json_object_map(text: Column) -> Column:
    """The top-level object as a map of key to raw value text; null unless the text is a JSON object."""
    return F.from_json(text, T.MapType(T.StringType(), T.StringType()), JSON_OPTIONS)


def json_keys(text: Column) -> Column:
    """Top-level keys of a JSON object, null for anything else.

    ``json_object_keys`` skips over values without copying them, but rejects
    the non-numeric numbers NaN and Infinity; only texts holding those tokens
    take the slower full parse.
    """
    fast = F.json_object_keys(text)
    slow = F.map_keys(json_object_map(text))
    return F.when(fast.isNotNull(), fast).when(text.rlike("NaN|Infinity"), slow)


def is_json_object(text: Column) -> Column:
    return json_keys(text).isNotNull()
