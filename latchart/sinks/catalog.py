"""Catalog tables: positional inserts that later readers see."""

from __future__ import annotations

from pyspark.sql import DataFrame


def insert_by_position(df: DataFrame, table: str) -> DataFrame:
    """Append `df` to the existing catalog `table` by column position, then refresh it.

    Column names of `df` are ignored; the table's column order decides.  The
    refresh drops cached file listings and data so later reads see the rows.
    """
    spark = df.sparkSession
    df.write.insertInto(table, overwrite=False)
    spark.catalog.refreshTable(table)
    return spark.table(table)
