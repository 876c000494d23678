"""Where jobs keep intermediate tables and checkpoints.

The cluster names a shared folder in ``spark.checkpoint.dir``; everything the library writes
for itself goes below it, one fresh folder per run. Only a local-mode session without that
setting gets a private temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext so ``DataFrame.checkpoint`` uses it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cadenza-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None where nothing has been written yet. Any other failure is raised."""
    if not exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without any file yet
            raise
        return None


def _found(spark: SparkSession, path: str):
    """Hadoop's view of ``path``, which may lie in any store that Spark reads; None if nothing is there."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = there.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(there) if files.exists(there) else None


def exists(spark: SparkSession, path: str) -> bool:
    return _found(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file; false for folders, patterns and missing paths."""
    found = None if set(path) & set("*?[{") else _found(spark, path)
    return found is not None and found.isFile()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing ``path``."""
    return exists(spark, f"{path}/_SUCCESS")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name``, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/cadenza/{name}/{uuid.uuid4().hex}"
