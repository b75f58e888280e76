"""Avro file archive of activity events.

Written with Spark's built-in Avro file format (addressed by class name, which works without the
separate ``spark-avro`` package name registration).  The record schema is fixed and non-nullable,
so every file of the archive shares one writer schema; appends add files and never rewrite
earlier ones.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Record schema of an archived activity event: twelve required fields.
EVENT_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "ActivityEvent",
        "namespace": "signalyard",
        "fields": [
            {"name": "id", "type": "long"},
            {"name": "created_at", "type": "string"},
            {"name": "event_type", "type": "string"},
            {"name": "login", "type": "string"},
            {"name": "user_id", "type": "long"},
            {"name": "avatar", "type": "string"},
            {"name": "repo_id", "type": "long"},
            {"name": "repo_name", "type": "string"},
            {"name": "commit_messages", "type": {"type": "array", "items": "string"}},
            {"name": "comment_body", "type": "string"},
            {"name": "pr_body", "type": "string"},
            {"name": "language", "type": "string"},
        ],
    }
)


def append_events(events: DataFrame, path: str, schema: str = EVENT_AVRO_SCHEMA) -> None:
    """Append events to the archive at ``path`` with the fixed record schema."""
    fields = [f["name"] for f in json.loads(schema)["fields"]]
    events.select(*fields).write.format(AVRO_FORMAT).option("avroSchema", schema).mode("append").save(path)


def read_events(spark: SparkSession, path: str, schema: str = EVENT_AVRO_SCHEMA) -> DataFrame:
    """The whole archive."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema).load(path)
