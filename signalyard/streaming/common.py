"""Stream sources and idempotent micro-batch writes.

Topic archives are folders of Parquet files with the columns of Spark's Kafka source; a live
deployment reads the same columns with ``readStream.format("kafka")`` (see :func:`kafka_stream`).

Every micro-batch writes its output to a folder ``version=<n>/attempt=<id>`` of its own.  An attempt
counts once it holds the ``_SUCCESS`` file that ends a finished write: readers skip the rest, and a
replayed batch is written again unless an earlier attempt finished.  So a version is complete or
absent.  ``n`` is the batch id plus a per-checkpoint base, recorded next to the checkpoint, so a job
started over on a fresh checkpoint keeps counting upwards and never collides with versions of
earlier runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION = "version"


def folder_stream(
    spark: SparkSession, folder: str, schema, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder (optionally only files matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def topic_archive_stream(
    spark: SparkSession, folder: str, schema, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of a topic archive folder (optionally only files matching ``glob``)."""
    stream = folder_stream(spark, folder, schema, glob, max_files_per_trigger)
    return stream.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The same envelope columns from a live Kafka topic (needs the Kafka connector on the classpath).

    ``topic`` may list several topics separated by commas.  With ``starting_offsets`` (Kafka's
    JSON form, ``{"topic": {"0": 42}}``, see :func:`kafka_starting_offsets`) exactly the listed
    partitions are assigned, so unlisted partitions are not read; offsets are only honoured when
    the query starts without a checkpoint.  ``max_offsets_per_trigger`` bounds each micro-batch.
    """
    import json

    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if starting_offsets:
        listed = json.loads(starting_offsets)
        assigned = {t: sorted(int(p) for p in parts) for t, parts in listed.items()}
        reader = reader.option("assign", json.dumps(assigned)).option("startingOffsets", starting_offsets)
    else:
        reader = reader.option("subscribe", topic)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_publish(messages: DataFrame, servers: str) -> None:
    """Write ``topic, key, value`` messages to Kafka (needs the Kafka connector on the classpath)."""
    messages.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def kafka_starting_offsets(resume: DataFrame, topic: str) -> str:
    """Kafka's ``startingOffsets`` JSON from a resume table (``partition, next_offset``).

    The resume table has one row per topic partition, so collecting it is bounded by the
    topic's partition count.
    """
    import json

    offsets = {str(r["partition"]): int(r["next_offset"]) for r in resume.collect()}
    return json.dumps({topic: offsets})


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write finished, through Hadoop's file system."""
    context = spark.sparkContext
    done = context._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(done)
    return [status.getPath().getParent().toString() for status in found or []]


def saved_at_first_start(table: DataFrame, path: str) -> DataFrame:
    """``table`` as it was when a job first started: written to ``path`` once, read from there later.

    Rows of an interrupted first write stay beside the full ones, so readers must not mind copies.
    """
    spark = table.sparkSession
    if not finished_folders(spark, path):
        table.write.mode("append").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def version_base(spark: SparkSession, checkpoint: str, outputs: list[str]) -> int:
    """Version offset for this checkpoint: fixed once, above every version already written."""
    marker = checkpoint.rstrip("/") + "-version-base"
    if not finished_folders(spark, marker):
        tops = [read_versions(spark, path, f"{VERSION} bigint").agg(F.max(VERSION)).first()[0] for path in outputs]
        base = max([-1, *(top for top in tops if top is not None)]) + 1
        saved_at_first_start(spark.createDataFrame([(base,)], "base bigint"), marker)
    return spark.read.parquet(marker).agg(F.max("base")).first()[0]


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as the rows of ``version``, unless an earlier attempt finished that."""
    folder = f"{path.rstrip('/')}/{VERSION}={version}"
    if not finished_folders(df.sparkSession, f"{folder}/attempt=*"):
        df.write.parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def read_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all finished versions, with their ``version`` (empty when there are none)."""
    folders = finished_folders(spark, f"{path.rstrip('/')}/{VERSION}=*/attempt=*")
    columns = StructType.fromDDL(schema).fieldNames()
    if VERSION not in columns:
        schema, columns = f"{schema}, {VERSION} bigint", [*columns, VERSION]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*columns)


def read_versions_before(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    """Rows written by versions lower than ``version`` (empty when nothing was written)."""
    return read_versions(spark, path, schema).where(F.col(VERSION) < version)


def start_with_partitions(spark: SparkSession, writer, state_partitions: int | None):
    """Start a streaming writer with ``state_partitions`` shuffle partitions for its state.

    A streaming query fixes its state partitioning when it first starts (it is then kept in the
    checkpoint), and adaptive execution does not resize it; the session setting is applied only
    for the start and restored afterwards.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
