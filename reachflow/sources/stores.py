"""Stores for mutable state on plain Parquet: versioned tables, hash-bucketed
keyed tables and key lookups.

Parquet has no MERGE. State changes are therefore written either as a new
table version in its own folder (so a retried batch overwrites the very same
folder and never the version it reads), or, for large keyed tables, by
rewriting only the hash buckets a batch touches.

A bucketed table is a folder ``rows`` of bucket files and a folder ``manifest``.
Rewritten buckets go to a new folder under ``rows``; then one manifest file that
names the valid folder of every bucket is added, which changes the whole table at
once. A job that is killed before leaves the table as it was, with some files that
nothing reads.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={int(version):012d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write one table version; rewriting the same version replaces it whole."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def bucket_of(keys: Sequence[str], buckets: int, spread_by: str | None = None, spread: int = 1):
    """Stable hash bucket of a key (xxhash64 of the key columns).

    With ``spread_by``, the rows of one key are spread over ``spread``
    consecutive buckets by a hash of that other column, so a key holding a large
    share of all rows (a very popular account) does not make one huge bucket.
    """
    base = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    if spread_by is None or spread <= 1:
        return base.cast("int")
    offset = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
    return F.pmod(base + offset, F.lit(buckets)).cast("int")


def key_buckets(keys_df: DataFrame, keys: Sequence[str], buckets: int, spread: int = 1) -> list[int]:
    """Every bucket that may hold rows of the given keys (their ``spread``
    consecutive buckets); at most ``buckets`` ids reach the driver."""
    base = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    offsets = F.sequence(F.lit(0), F.lit(max(spread, 1) - 1))
    ids = keys_df.select(
        F.explode(F.transform(offsets, lambda s: F.pmod(base + s, F.lit(buckets)).cast("int"))).alias(BUCKET)
    )
    return sorted(r[0] for r in ids.distinct().collect())


def _manifest(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """Number of the newest manifest (-1: none) and the valid folder of each bucket with rows."""
    files = spark.read.schema("bucket int, folder string").parquet(f"{path}/manifest").inputFiles()
    newest = max(int(re.search(r"/edition=(\d+)/", f)[1]) for f in files)
    rows = spark.read.schema("bucket int, folder string").parquet(f"{path}/manifest/edition={newest}").collect()
    return newest, {r["bucket"]: r["folder"] for r in rows if r["folder"]}


def _write_rows(rows: DataFrame, path: str) -> dict[int, str]:
    """Write rows with their bucket column to a new folder; the buckets that have rows there.

    Rows are rebalanced on the bucket: small buckets are packed into one task (one file
    per bucket) and a bucket holding a hot key's many rows is split over several tasks.
    """
    folder = f"write={uuid.uuid4().hex}"
    rows.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/rows/{folder}")
    files = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows/{folder}").inputFiles()
    return {int(re.search(rf"/{BUCKET}=(\d+)/", f)[1]): folder for f in files}


def _commit(spark: SparkSession, path: str, edition: int, folders: dict[int, str]) -> None:
    """Make ``folders`` the table. The manifest is one file, so it appears whole or not at all."""
    rows = spark.createDataFrame([*folders.items(), (-1, None)], "bucket int, folder string")
    rows.coalesce(1).write.mode("append").parquet(f"{path}/manifest/edition={edition}")


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], buckets: int, spread_by: str | None = None, spread: int = 1
) -> None:
    """Create a keyed table partitioned by hash bucket of its key."""
    rows = df.withColumn(BUCKET, bucket_of(keys, buckets, spread_by, spread))
    _commit(df.sparkSession, path, 0, _write_rows(rows, path))


def read_bucketed(
    spark: SparkSession, path: str, schema: T.StructType | None = None, only: Sequence[int] | None = None
) -> DataFrame:
    """A bucketed table, with its bucket column, or ``only`` some of its buckets, whose
    files are then the only ones read; give ``schema`` (without the bucket column) when
    the table may hold no rows yet."""
    folders = _manifest(spark, path)[1]
    found = [f"{path}/rows/{folder}/{BUCKET}={b}" for b, folder in sorted(folders.items()) if only is None or b in only]
    if schema is None:
        schema = spark.read.parquet(f"{path}/rows/{next(iter(folders.values()))}").drop(BUCKET).schema
    schema = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*found).select(schema.names)


def merge_touched_buckets(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    batch_keys: Sequence[str],
    keys: Sequence[str],
    buckets: int,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    schema: T.StructType | None = None,
    spread_by: str | None = None,
    spread: int = 1,
) -> list[int]:
    """Apply ``batch`` to the bucketed table at ``path``, rewriting only the
    buckets whose keys the batch touches.

    The touched bucket ids (at most ``buckets`` values) are the only thing
    brought to the driver; only the old files of those buckets are read.
    ``merge(old, batch)`` must be idempotent, which makes a retried batch
    harmless. Give ``schema`` (without the bucket column) while the table may
    hold no rows.
    """
    touched = touched_buckets(batch, batch_keys, buckets, spread_by, spread)
    if not touched:
        return []
    old = read_bucketed(spark, path, schema, touched).drop(BUCKET)
    merged = merge(old, batch).withColumn(BUCKET, bucket_of(keys, buckets, spread_by, spread))
    rewrite_buckets(spark, path, merged, touched)
    return touched


def touched_buckets(
    rows: DataFrame, keys: Sequence[str], buckets: int, spread_by: str | None = None, spread: int = 1
) -> list[int]:
    """Bucket ids of the given rows (at most ``buckets`` values reach the driver)."""
    ids = rows.select(bucket_of(keys, buckets, spread_by, spread).alias(BUCKET)).distinct()
    return sorted(r[0] for r in ids.collect())


def rewrite_buckets(spark: SparkSession, path: str, rows: DataFrame, touched: Sequence[int]) -> None:
    """Replace the ``touched`` buckets by ``rows`` (which carry the bucket column); a
    touched bucket without rows becomes empty."""
    written = _write_rows(rows, path)
    edition, folders = _manifest(spark, path)
    kept = {b: f for b, f in folders.items() if b not in touched}
    _commit(spark, path, edition + 1, kept | written)


def read_keys(
    spark: SparkSession, path: str, keys: DataFrame, key_cols: Sequence[str], buckets: int, columns: Sequence[str]
) -> DataFrame:
    """Rows of the bucketed table at ``path`` whose key equals a requested key exactly. Only
    the files of the buckets that the keys fall into are read."""
    wanted = key_buckets(keys.select(*key_cols).dropna(), key_cols, buckets)
    return scan_by_key(read_bucketed(spark, path, only=wanted), keys, key_cols, columns)


def scan_by_key(
    table: DataFrame, keys: DataFrame, key_cols: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows of ``table`` whose key equals a requested key exactly: a left-semi join with
    the distinct requested keys, planned alike for any number of them."""
    rows = table.join(keys.select(*key_cols).dropna().distinct(), list(key_cols), "left_semi")
    return rows if columns is None else rows.select(*columns)
