"""The raw event archive: a lossless copy of every usable message, partitioned by
date so that reads of a date range touch only those folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachflow.settings import EVENT_SCHEMA

ARCHIVE_SCHEMA = T.StructType(
    [f if f.name != "partition_date" else T.StructField("partition_date", T.DateType()) for f in EVENT_SCHEMA.fields]
    + [T.StructField("event_time", T.TimestampType())]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]


def filing_date(partition_date="partition_date", created_time="created_time"):
    """The date a message is filed under: partition_date if it is a real date written
    yyyy-MM-dd, else the day of created_time. Some producers send the epoch seconds
    read as days ('4696170-11-01'), which files nothing."""
    real = lambda text: F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    return F.coalesce(real(F.col(partition_date)), real(F.substring(created_time, 1, 10)))


# Folder column of the archive.
ARCHIVE_DAY = "archive_day"


def to_archive_rows(events: DataFrame) -> DataFrame:
    """Events (with event_time) in the archive layout, partition_date as a date,
    plus the folder column."""
    rows = events.withColumn("partition_date", filing_date()).select(*ARCHIVE_COLUMNS)
    return rows.withColumn(ARCHIVE_DAY, F.col("partition_date").cast("string"))


def write_archive(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write archive rows in one folder per archive date.

    The rows are rebalanced on the date before the write: adaptive execution
    packs small dates together and splits a large date over several tasks,
    so each task writes files near the advisory partition size instead of one
    task writing a whole day, or every task writing a sliver of every day.
    """
    rows.hint("rebalance", ARCHIVE_DAY).write.mode(mode).partitionBy(ARCHIVE_DAY).parquet(path)


_STORED_SCHEMA = T.StructType(ARCHIVE_SCHEMA.fields + [T.StructField(ARCHIVE_DAY, T.StringType())])


def read_archive(spark: SparkSession, path: str, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """Archive rows, optionally only the dates first_date..last_date (inclusive,
    yyyy-MM-dd). The date test is also put on the folder
    column, so only the folders of those dates are read."""
    df = spark.read.schema(_STORED_SCHEMA).parquet(path)
    if first_date is not None:
        df = df.where((F.col(ARCHIVE_DAY) >= F.lit(first_date)) & (F.col("partition_date") >= F.lit(first_date).cast("date")))
    if last_date is not None:
        df = df.where((F.col(ARCHIVE_DAY) <= F.lit(last_date)) & (F.col("partition_date") <= F.lit(last_date).cast("date")))
    return df.select(*ARCHIVE_COLUMNS)
