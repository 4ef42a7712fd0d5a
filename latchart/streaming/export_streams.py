"""Streaming ingest of export CSV files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latchart.schema import LOG_COLUMNS
from latchart.sources.export_csv import CSV_OPTIONS, RAW_SCHEMA, parse_lines, raw_fields

#: Bytes of export files that one batch takes.
BATCH_SIZE = 256 * 1024 * 1024


def export_ingest_stream(spark: SparkSession, landing_path: str, out_path: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = False,
                         interval: str = "1 minute") -> StreamingQuery:
    """Parse each landed export file once into typed log rows, dropping malformed lines.

    The file source records which files it has taken in the checkpoint, and
    the Parquet sink commits each batch once, so a restart neither skips nor
    repeats a file.  A batch takes waiting files up to `BATCH_SIZE`, one at
    least, so that a backlog of small files needs few batches; `files_per_batch`
    limits their number instead.  Lines are judged exactly as by `read_export_drop_malformed`.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_SIZE}
    raw = (spark.readStream.schema(RAW_SCHEMA).options(**CSV_OPTIONS, **limit)
           .csv(landing_path))
    rows = (parse_lines(raw_fields(raw)).where(~F.col("malformed"))
            .select("source_file", *LOG_COLUMNS))
    writer = (rows.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()
