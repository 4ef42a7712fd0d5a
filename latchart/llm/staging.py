"""Intermediate tables of multi-step operators, kept where every executor can read them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that `staged` has written and `discard` has not removed.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staging_folder(spark: SparkSession) -> str:
    """The shared folder in `spark.checkpoint.dir`; the warehouse folder where that is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files as they end, which bounds the disk of a long job."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def staged(df: DataFrame) -> DataFrame:
    """`df` written once to the shared folder and read back: cuts lineage and survives lost executors.

    The files stay, because the returned DataFrame reads them lazily, until
    `discard` removes them or whoever owns the folder expires them.
    """
    spark = df.sparkSession
    path = f"{staging_folder(spark)}/staged-{uuid.uuid4().hex}"
    with _shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that `staged` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
