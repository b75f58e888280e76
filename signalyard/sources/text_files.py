"""Plain text files as a table of lines.

``spark.read.text`` splits files on line breaks and reads them in parallel splits.  Each row
keeps the file it came from, so jobs can group or trace by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path, line``: every line of the given files or folders (local, HDFS or object store).

    Lines end at line feeds; a carriage return before one stays part of its line.
    """
    return spark.read.text(paths, lineSep="\n").select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
