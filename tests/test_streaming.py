"""Streaming jobs: stream results equal batch results, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def _split(spark, data_dir, name, key, folder):
    """Write the table as two files: rows with ``key`` below its median, then the rest."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    order = F.unix_micros(F.col(key).cast("timestamp")) if key == "timestamp" else F.col(key)
    df = df.withColumn("__k", order)
    median = df.approxQuantile("__k", [0.5], 0.0)[0]
    first, second = f"{folder}/a", f"{folder}/b"
    df.where(F.col("__k") < median).drop("__k").coalesce(1).write.parquet(first)
    df.where(F.col("__k") >= median).drop("__k").coalesce(1).write.parquet(second)
    df = df.drop("__k")
    return df.schema, first, second


def _stage(src: str, dst: str) -> None:
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(dst, f"{os.path.basename(src)}-{f}"))


def test_unfinished_version_is_written_again(spark, tmp_path):
    from signalyard.streaming.common import read_versions, write_version

    path = str(tmp_path / "out")
    # An attempt that stopped while its files were moved into place: data, but no _SUCCESS.
    partial = f"{path}/version=3/attempt=stopped"
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial)
    assert read_versions(spark, path, "id bigint").count() == 0
    write_version(spark.range(5), path, 3)
    write_version(spark.range(5), path, 3)
    assert sorted(tuple(r) for r in read_versions(spark, path, "id bigint").collect()) == [(i, 3) for i in range(5)]
