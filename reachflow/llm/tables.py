"""Passing texts to Python in small batches, cutting lineage and filtering by key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachflow.sources.tables import new_run_dir

#: Rows handed to Python at a time; keeps a batch of long texts within memory.
BATCH_ROWS = 256


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back,
    so that later steps neither repeat its work nor depend on a lost executor."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame,
    work: Callable[[pa.RecordBatch, list[bytes]], dict],
    schema: str | StructType,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``work(batch, texts)`` to small batches of ``df``.

    ``texts`` holds the UTF-8 bytes of ``text_col``, empty where it is null.
    ``work`` returns columns by name in the order of ``schema``.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    as_bytes = df.withColumn(text_col, F.col(text_col).cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [t or b"" for t in batch.column(text_col).to_pylist()]
                yield pa.RecordBatch.from_pydict(work(batch, texts))

    return as_bytes.mapInArrow(run, schema)


def keep_texts(df: DataFrame, wanted: Callable[[list[bytes]], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose texts ``wanted`` marks, with all their columns and no shuffle."""

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        rows = batch.filter(pa.array(wanted(texts), pa.bool_()))
        columns = dict(zip(rows.schema.names, rows.columns, strict=True))
        columns[text_col] = columns[text_col].cast(pa.string())
        return columns

    return map_texts(df, work, df.schema, text_col)


class KeyFilter:
    """A bitmap of fixed size that tells which 64-bit keys may be in a set.

    Its size does not depend on the number of keys, so it can be sent to every
    executor. It never misses a key; with very many keys it lets more others
    through, which the join that follows removes.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: DataFrame, column: str, size_log2: int = 24) -> KeyFilter:
        """A filter of ``2 ** size_log2`` bits over a bigint column, built on the executors."""
        slot = F.col(column).bitwiseAND((1 << size_log2) - 1)
        words = (
            keys.filter(F.col(column).isNotNull())
            .groupBy(F.shiftright(slot, 5).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast({} & 31 as int))".format(column))).alias("bits"))
            .toArrow()
        )
        bits = np.zeros(1 << (size_log2 - 5), np.uint32)
        bits[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
        return cls(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        slot = keys & np.uint64(32 * len(self.bits) - 1)
        word = self.bits[(slot >> np.uint64(5)).astype(np.int64)]
        return (word >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def broadcast(spark: SparkSession, value):
    """Send a value of bounded size to every executor once."""
    return spark.sparkContext.broadcast(value)


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A column of lists: row i holds values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
