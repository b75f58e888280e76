"""Strict JSON checks on message payloads.

``from_json`` coerces (a number read as a string field becomes text, ``"1"`` read as a long
becomes 1), so it cannot tell a wrong type from a right one.  These helpers parse the text once
into a VARIANT and read the JSON type of each field from ``schema_of_variant``, which keeps JSON
integers (``BIGINT``), fractions (``DECIMAL``/``DOUBLE``), strings, nulls (``VOID``), objects
and arrays apart.  Everything stays inside built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field kinds a decoder can require.
INTEGER = "integer"
STRING = "string"

# Type names reported by ``schema_of_variant`` for JSON scalars.
INTEGER_SCHEMA = "BIGINT"
STRING_SCHEMA = "STRING"
NULL_SCHEMA = "VOID"


def payload_text(value: Column) -> Column:
    """Message bytes as text, or null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def sole_value(text: Column) -> Column:
    """The text as VARIANT when it holds exactly one JSON value, else null.

    ``try_parse_json`` stops after the first complete value.  Text after it is caught by parsing
    the text as the only item of an array and as the only field of an object: nothing but one
    value fits both.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(F.size(items) == 1, F.try_variant_get(field, "$.v", "variant"))


def schema_at(obj: Column, path: str) -> Column:
    """``schema_of_variant`` of the value at ``path``: ``BIGINT``, ``STRING``, ``VOID`` (JSON null),
    ``DECIMAL(..)``, ``OBJECT<..>``, ``ARRAY<..>``...; null when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(obj, path, "variant"))


def string_array_ok(obj: Column, path: str) -> Column:
    """True when ``path`` is an array whose every element is a JSON string."""
    items = F.try_variant_get(obj, path, "array<variant>")
    return items.isNotNull() & F.forall(items, lambda x: F.schema_of_variant(x) == "STRING")


def string_array(obj: Column, path: str) -> Column:
    """The array at ``path`` as ``array<string>``."""
    return F.try_variant_get(obj, path, "array<string>")


def get_long(obj: Column, path: str) -> Column:
    return F.try_variant_get(obj, path, "bigint")


def get_string(obj: Column, path: str) -> Column:
    return F.try_variant_get(obj, path, "string")
