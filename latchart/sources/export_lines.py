"""Export files line by line: every data line with its number, its typed fields, and why it cannot be loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchart.operators.cleaning import complete_rows_condition
from latchart.schema import LOG_COLUMNS
from latchart.session import checkpointed
from latchart.sources.export_csv import CORRUPT, CSV_OPTIONS, FILE_DAY_PATTERN, trimmed, typed_columns

#: How one line is split; the options of the file reader that make sense for it.
LINE_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "columnPruning", "encoding", "multiLine")}


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the files: file_name, file_time, line_no from 1, and the line without its newline.

    A large file is read in blocks by several tasks.  Row ids count up inside a
    block, so a line's number is its place in the block plus the lines of the
    blocks before.  The lines are checkpointed first, as ids may differ when a
    file is read again.
    """
    lines = spark.read.text([paths] if isinstance(paths, str) else list(paths), lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    lines = checkpointed(lines)
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return lines.join(blocks, ["file_name", "_block"]).select("file_name", "file_time", number.alias("line_no"), "line")


def judged_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The non-blank data lines with the eleven typed log columns, file_day, and `reason`.

    `reason` is the first that applies, NULL for a line that can be loaded:
    'fields' (other than eleven), 'value' (a non-empty field that does not parse
    as its type), 'missing' (an empty field or a NaN time), 'day' (the access is
    not of the day in the file's name).
    """
    lines = numbered_lines(spark, paths).where((F.col("line_no") > 1) & F.col("line").rlike(r"(?U)\S"))
    source = ["file_name", "file_time", "line_no", "line"]
    fields = ", ".join(f"{column} string" for column in [*LOG_COLUMNS, CORRUPT])
    split = lines.withColumn("_fields", F.from_csv(F.regexp_replace("line", r"\r\z", ""), fields, LINE_OPTIONS)).select(*source, "_fields.*")
    split = split.select(*source, *(trimmed(column).alias(column) for column in LOG_COLUMNS), F.col(CORRUPT).isNotNull().alias("_bad_count"))
    typed, bad_value = typed_columns()
    rows = split.select(*source, *typed, "_bad_count", bad_value.alias("_bad_value")).withColumn(
        "file_day", F.to_date(F.regexp_extract("file_name", FILE_DAY_PATTERN, 1)))
    reason = (F.when(F.col("_bad_count"), "fields").when(F.col("_bad_value"), "value").when(~complete_rows_condition(), "missing")
              .when(~F.to_date("access_time").eqNullSafe(F.col("file_day")), "day"))
    return rows.withColumn("reason", reason).drop("_bad_count", "_bad_value")
