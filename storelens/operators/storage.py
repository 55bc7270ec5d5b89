"""Where jobs keep intermediate and written tables.

A cluster names a shared, reliable folder in ``spark.checkpoint.dir``. Jobs that
must cut lineage or write result tables use that folder, never a machine-local
temporary directory, so their output survives the loss of an executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = os.path.dirname(sc_dir.rstrip("/"))
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` if it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "storelens", f"{name}-{uuid.uuid4().hex[:12]}")


def publish_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the only part file of the dataset in ``folder`` to ``target`` in one step.

    Fails if ``target`` exists, so of several writers one succeeds, and a reader
    sees the whole file or none. Works on any file system that Spark writes to.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    parts = path(folder).getFileSystem(conf).globStatus(path(os.path.join(folder, "part-*")))
    if len(parts) != 1:
        raise ValueError(f"{folder} has {len(parts)} part files, not one")
    path(target).getFileSystem(conf).mkdirs(path(target).getParent())
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(target).getFileSystem(conf).getUri(), conf)
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files.rename(parts[0].getPath(), path(target), options)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
