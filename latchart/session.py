"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Jobs that cut lineage or stage tables write below it, never to a
    machine-local temporary folder, so the files outlive a lost executor.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """An unused path for a table whose caller names none: in the checkpoint folder, else the warehouse."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    folder = folder or spark.conf.get("spark.sql.warehouse.dir")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """`df` computed once for several consumers in one plan.

    Adaptive execution does not always reuse an identical exchange, so a table
    read by two branches (such as the subgroup table feeding both the trial
    limits and the revision) could be computed twice.  When the session names
    a shared checkpoint folder the table is checkpointed there, which also cuts
    its lineage; otherwise it is returned unchanged and may be recomputed.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        return df
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def checkpointed(df):
    """`df` written to the shared checkpoint folder and read back, cutting its lineage.

    Used where rows must be fixed before a write changes what they were read
    from; raises with a clear message when no shared folder is configured.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
