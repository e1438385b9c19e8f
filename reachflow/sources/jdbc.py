"""Lookup and serving tables kept in a SQL database, read and written with
Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reachflow.operators.state import replace_rows


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Load a table; large tables are read in parallel ranges of a numeric
    column, and the column list is pushed into the SELECT."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return df if columns is None else df.select(*columns)


def load_lookups(spark: SparkSession, url: str, properties: dict | None = None) -> dict[str, DataFrame]:
    """The producers' lookups: brands (tag, link), places (latitude, longitude)
    and user names."""
    return {
        "tags": read_sql_table(spark, url, "tags", ["tag", "link"], properties),
        "locations": read_sql_table(spark, url, "locations", ["latitude", "longitude"], properties),
        "users": read_sql_table(spark, url, "users", ["username"], properties),
    }


def replace_rows_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    work_path: str,
    properties: dict | None = None,
) -> DataFrame:
    """Replace whole rows by key in a SQL table; rows of other keys stay.

    For the serving tables (one row per brand or user, small by construction):
    the current table is read, merged with ``rows`` in Spark, written to
    ``work_path`` so the result no longer depends on the table, and then written
    back with a truncating overwrite that keeps the table's definition. Running
    it again with the same rows gives the same table.
    """
    current = read_sql_table(spark, url, table, rows.columns, properties)
    replace_rows(current, rows, keys).write.mode("overwrite").parquet(work_path)
    merged = spark.read.parquet(work_path)
    writer = merged.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
    return merged


def write_staging_table(rows: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Write rows to a staging table in batches; a database-side MERGE or REPLACE
    from it then swaps whole rows by key in one statement."""
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
