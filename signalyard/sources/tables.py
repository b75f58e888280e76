"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).  Columns are
selected by the callers, so the scans read only what each job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_LINES = "post_lines"
DOC_LINES = "doc_lines"
FEED_PAGES = "feed_pages"
ACTIVITY_MESSAGES = "activity_messages"
REPOSITORIES = "repositories"
HEALTH_MESSAGES = "health_messages"
EVENT_STORE = "event_store"
# The same rows numbered by the delivery that brought them, for streams.
FEED_DELIVERIES = "feed_deliveries"
ACTIVITY_DELIVERIES = "activity_deliveries"
HEALTH_DELIVERIES = "health_deliveries"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder.

    The jobs state all times in UTC (month keys, timestamps shown), so the session time zone is
    set to UTC here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a topic archive with the columns of Spark's Kafka source.

    ``timestamp`` is normalised to a zoned ``timestamp`` so it can drive windows and watermarks.
    """
    df = read_table(spark, data_dir, name)
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
