"""Decoding topic messages into typed rows with a rejection reason.

A topic archive has the columns of Spark's Kafka source (``key, value, topic, partition, offset,
timestamp``).  Rows that share ``(topic, partition, offset)`` are one message delivered twice (a
replay, a byte-identical copy), so results are de-duplicated on that position before decoding.
Decoding is narrow; the single shuffle is the de-duplication, which hashes on near-unique rows
and so cannot skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import json_checks as J

POSITION = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class Field:
    """A required JSON field: its name in the message, its output column and JSON type."""

    json_name: str
    column: str
    kind: str  # J.INTEGER, J.STRING or "string_array"
    spark_type: str


def _value(obj: Column, f: Field) -> Column:
    path = f"$.{f.json_name}"
    if f.kind == "string_array":
        return J.string_array(obj, path)
    if f.kind == J.INTEGER:
        return J.get_long(obj, path).cast(f.spark_type)
    return J.get_string(obj, path)


def _type_ok(schema: Column, obj: Column, f: Field) -> Column:
    if f.kind == "string_array":
        return J.string_array_ok(obj, f"$.{f.json_name}")
    return schema == (J.INTEGER_SCHEMA if f.kind == J.INTEGER else J.STRING_SCHEMA)


def decode_json_messages(
    messages: DataFrame,
    fields: list[Field],
    keep: list[str],
    domain_check: Column | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """One row per message position: ``keep`` columns, ``reason`` and the typed fields.

    ``reason`` is null for a valid message, else the first of ``empty`` (null or zero-length
    value), ``malformed`` (not UTF-8 text of one JSON object), ``missing`` (a required field
    absent or null), ``type`` (a field of the wrong JSON type) and, when ``domain_check`` is
    given, ``domain`` (that check false on the typed fields).  Extra fields are ignored.
    With ``dedupe=False`` the caller removes replayed positions itself (streams do it with state).

    The payload is parsed once, and each field's JSON type is read once into its own column, so
    the generated code stays small.
    """
    if dedupe:
        # Replays repeat the whole row, so distinct rows are distinct positions; grouping on
        # every column is a plain hash aggregate, and copies are never parsed.
        messages = messages.select(*keep, "topic", "value").distinct()
    value = F.col("value")
    text = J.payload_text(value)
    # The text is parsed once into its own column; the object check reads that column twice, so
    # the optimizer keeps it as a separate projection instead of inlining the parse twice.
    raw = messages.select(
        *keep,
        "topic",
        J.sole_value(text).alias("__raw"),
        (value.isNull() | (F.length(value) == 0)).alias("__empty"),
    )
    is_object = F.coalesce(F.schema_of_variant("__raw").startswith("OBJECT"), F.lit(False))
    parsed = raw.select(*keep, "topic", F.when(is_object, F.col("__raw")).alias("__obj"), "__empty")
    o = F.col("__obj")
    typed_cols = [J.schema_at(o, f"$.{f.json_name}").alias(f"__s{i}") for i, f in enumerate(fields)]
    staged = parsed.select("*", *typed_cols)
    schemas = [F.col(f"__s{i}") for i in range(len(fields))]
    present = [s.isNotNull() & (s != J.NULL_SCHEMA) for s in schemas]
    typed = [_type_ok(s, o, f) for s, f in zip(schemas, fields)]
    reason = (
        F.when(F.col("__empty"), F.lit("empty"))
        .when(o.isNull(), F.lit("malformed"))
        .when(~_all(present), F.lit("missing"))
        .when(~_all(typed), F.lit("type"))
    )
    out = staged.select(
        *keep,
        "topic",
        reason.alias("reason"),
        *[_value(o, f).alias(f.column) for f in fields],
    )
    if domain_check is not None:
        out = out.withColumn(
            "reason",
            F.when(F.col("reason").isNull() & ~domain_check, F.lit("domain")).otherwise(F.col("reason")),
        )
    # The one-element array is a barrier: filters on ``reason`` or on decoded fields stay above
    # it, so the parse runs once per message, after de-duplication, instead of being pushed
    # into the scan and repeated inside the filter condition.
    out = out.drop("topic")
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
