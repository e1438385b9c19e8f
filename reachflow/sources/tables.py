"""Reading the stored tables and choosing where jobs may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs write intermediate and versioned tables to.

    It is the cluster's ``spark.checkpoint.dir`` (falling back to the
    SparkContext checkpoint directory). Jobs never pick a machine-local folder
    themselves; whoever starts the session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no shared folder to name: use a fresh
        # local one for this session.
        root = tempfile.mkdtemp(prefix="reachflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}/{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for what a job reads several times."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
