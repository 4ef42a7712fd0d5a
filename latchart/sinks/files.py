"""Parquet outputs partitioned by date, rewritten one partition at a time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.session import checkpointed


def _files(spark: SparkSession, folder: str) -> set[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {x.getPath().getName() for x in fs.listStatus(path)} if fs.exists(path) else set()


def partitions_from(spark: SparkSession, path: str, partition_col: str, first: object) -> list[str]:
    """Folders of the partitions `first` and later, for a read that lists no files of earlier ones."""
    names = (name for name in _files(spark, path) if name.startswith(f"{partition_col}="))
    return sorted(f"{path}/{name}" for name in names if name >= f"{partition_col}={first}")


def write_partitions(df: DataFrame, path: str, partition_col: str, values: Iterable[object] = ()) -> None:
    """Replace the partitions of `path` present in `df`; other partitions stay as they are.

    `values` names partitions that `df` holds completely: one that gets no row
    is overwritten with none, so a rerun never leaves rows of the run before.
    """
    spark = df.sparkSession
    folders = {f"{path}/{partition_col}={value}" for value in values}
    before = {folder: _files(spark, folder) for folder in folders}
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    empty_folders(df.drop(partition_col), [folder for folder, files in before.items() if files and _files(spark, folder) == files])


def empty_folders(like: DataFrame, folders: Iterable[str]) -> None:
    """Overwrite each partition folder with no rows of the layout of `like`."""
    for folder in folders:
        like.sparkSession.createDataFrame([], like.schema).write.mode("overwrite").parquet(folder)


def archive_by_date(df: DataFrame, path: str, time_col: str = "access_time",
                    partition_col: str = "log_date", days: Iterable[object] = ()) -> None:
    """Land rows under `path` partitioned by the date of `time_col`.

    Only the dates present in `df` and the `days` named are replaced, so writing
    the same rows twice leaves the same folder and a later job reading a few
    dates prunes the rest.  Rows are clustered by date before writing, so each
    task writes few files; adaptive execution splits a day that is too large for
    one task.
    """
    dated = df.withColumn(partition_col, F.to_date(time_col))
    write_partitions(dated.hint("rebalance", partition_col), path, partition_col, days)


def merge_into_store(rows: DataFrame, path: str, keys: Sequence[str],
                     partition_col: str = "aggr_dt") -> None:
    """Upsert `rows` into the keyed Parquet store at `path`, partitioned by `partition_col`.

    Only the partitions holding the new rows are read and rewritten: stored
    rows whose key is in `rows` are replaced, other stored rows of those
    partitions are kept, and all other partitions are left untouched.  The
    merged partitions are checkpointed before the overwrite, because Spark
    cannot overwrite files it is still reading.  Key columns must not be NULL.
    """
    spark = rows.sparkSession
    staged = checkpointed(rows)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        write_partitions(staged, path, partition_col)
        return
    # A store that has only seen empty writes holds no file to take a schema from.
    stored = spark.read.schema(staged.schema).parquet(path)
    touched = staged.select(partition_col).distinct()
    kept = (stored.join(touched, partition_col, "left_semi")
            .join(staged.select(*keys), list(keys), "left_anti"))
    merged = checkpointed(kept.select(*staged.columns).unionByName(staged))
    write_partitions(merged, path, partition_col)
