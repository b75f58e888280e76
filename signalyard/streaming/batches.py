"""Micro-batches with several outputs that count together.

A batch writes each output to ``<output>/version=<n>/attempt=<id>`` and then one commit record to
``commits/version=<n>/attempt=<id>``.  Readers take only the folders that a record names.  So a batch
counts as a whole or not at all: after a stop between any two writes it is handled again, on the old
checkpoint or on a new one, and what the stopped attempt wrote is never read.

Two kinds of outputs carry state from batch to batch.  A *state* output is written whole by every
batch, and only the last one is read.  A *log* output gets what the batch adds; every
``COMPACT_EVERY`` versions a batch writes the sum of it all, and readers start from there, so that a
batch reads a bounded number of folders however long the job has run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.operators.number_runs import as_runs, merge_runs, outside_runs
from signalyard.schemas import OFFSET_RUN
from signalyard.streaming.common import VERSION, finished_folders, folder_stream, run_to_end, start_with_partitions, version_base

#: (batch, version, hold) to the outputs of a batch, by name; ``hold`` persists a table until they are committed.
Handler = Callable[[DataFrame, int, Callable[[DataFrame], DataFrame]], dict[str, DataFrame]]

COMMITS = "commits"
COMPACT_EVERY = 32

_ATTEMPT = re.compile(r"/version=(\d+)/attempt=(\w+)/?$")


@dataclass(frozen=True)
class BatchOutputs:
    """The outputs below one folder.  One job writes them; any number may read."""

    root: str

    def committed(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The attempt that counts of every committed version (below ``before``), in rising order."""
        found = (_ATTEMPT.search(f).groups() for f in finished_folders(spark, f"{self.root}/{COMMITS}/{VERSION}=*/attempt=*"))
        versions = {int(version): attempt for version, attempt in found}
        return {v: versions[v] for v in sorted(versions) if before is None or v < before}

    def write(self, spark: SparkSession, version: int, outputs: dict[str, DataFrame]) -> None:
        """Write all outputs of a batch, then its commit record."""
        attempt = f"{VERSION}={version}/attempt={uuid.uuid4().hex}"
        for name, rows in outputs.items():
            rows.write.parquet(f"{self.root}/{name}/{attempt}")
        record = spark.range(0, 1, 1, 1).select(F.lit(", ".join(outputs)).alias("outputs"))
        record.write.parquet(f"{self.root}/{COMMITS}/{attempt}")

    def _read(self, spark: SparkSession, name: str, schema: str, versions: dict[int, str]) -> DataFrame:
        if not versions:
            columns = StructType.fromDDL(f"{schema}, {VERSION} bigint")
            return spark.range(0).select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in columns])
        folder = f"{self.root}/{name}"
        rows = spark.read.schema(f"{schema}, {VERSION} bigint").option("basePath", folder)
        return rows.parquet(*(f"{folder}/{VERSION}={v}/attempt={a}" for v, a in versions.items())).drop("attempt")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """The rows of every committed batch, with its ``version``."""
        return self._read(spark, name, schema, self.committed(spark))

    def read_state(self, spark: SparkSession, name: str, schema: str, before: int | None = None) -> DataFrame:
        """A state output as the last batch (before a version) left it."""
        last = [*self.committed(spark, before).items()][-1:]
        return self._read(spark, name, schema, dict(last)).drop(VERSION)

    def read_log(self, spark: SparkSession, name: str, schema: str, before: int | None = None) -> DataFrame:
        """A log output from the last version on that holds the sum of all earlier ones."""
        versions = self.committed(spark, before)
        start = max((v for v in versions if v % COMPACT_EVERY == 0), default=0)
        return self._read(spark, name, schema, {v: a for v, a in versions.items() if v >= start})


def log_rows(version: int, added: DataFrame, everything: Callable[[], DataFrame]) -> DataFrame:
    """What a batch writes to a log output: its own rows, or from time to time the sum of all."""
    return everything() if version % COMPACT_EVERY == 0 else added


def start_batches(
    stream: DataFrame, outputs: BatchOutputs, checkpoint: str, handle: Handler, trigger: dict, state_partitions: int | None = None
):
    """Start a job that commits what ``handle`` returns for each micro-batch.

    A batch that is committed already is skipped.  ``state_partitions`` is for streams with state of
    their own; see :func:`start_with_partitions`.
    """
    spark = stream.sparkSession
    base = version_base(spark, checkpoint, [f"{outputs.root}/{COMMITS}"])

    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_batch(outputs, batch, base + batch_id, handle)

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(**trigger)
    return start_with_partitions(spark, writer, state_partitions)


def commit_batch(outputs: BatchOutputs, batch: DataFrame, version: int, handle: Handler) -> None:
    """Handle one micro-batch under its version, unless that is committed."""
    spark = batch.sparkSession
    if version in outputs.committed(spark):
        return
    held: list[DataFrame] = []

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return df

    try:
        outputs.write(spark, version, handle(batch, version, hold))
    finally:
        for df in held:
            df.unpersist()


def unread_messages(outputs: BatchOutputs, batch: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """The messages of a batch that no earlier one had, one row each, and all positions read so far.

    The positions are runs of offsets, to be committed as the state output ``seen``.
    """
    keys = ["topic", "partition"]
    seen = outputs.read_state(batch.sparkSession, "seen", OFFSET_RUN, version)
    fresh = outside_runs(batch.dropDuplicates([*keys, "offset"]), seen, keys, "offset")
    return fresh, merge_runs(seen.unionByName(as_runs(batch.select(*keys, "offset").distinct(), keys, "offset")), keys)


def delivery_number(batch: DataFrame, version: int) -> int:
    """The number of the delivery that a batch brought; its version where rows don't tell."""
    last = batch.agg(F.max("delivery")).first()[0] if "delivery" in batch.columns else None
    return version if last is None else last


def replay_deliveries(rows: DataFrame, inbox: str, start: Callable[[DataFrame], object]) -> None:
    """Land the rows of each ``delivery`` in a folder, in rising order, and let a job handle it before the next.

    ``start`` gets the stream of the folder and starts the job on what is there (``availableNow``).
    The job starts anew for every delivery, as a scheduled one does.
    """
    spark = rows.sparkSession
    for number in sorted(r[0] for r in rows.select("delivery").distinct().collect()):
        rows.where(F.col("delivery") == number).write.mode("append").parquet(inbox)
        run_to_end(start(folder_stream(spark, inbox, rows.schema)))
