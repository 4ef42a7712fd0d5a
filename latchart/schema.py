"""Column names and schemas shared by the whole library."""

from pyspark.sql import types as T

# A screen is identified by these four columns, compared exactly as text.
KEYS = ["chain_id", "app_id", "page_name", "page_type"]

# The eleven fields of one log record, in export order.
LOG_COLUMNS = [
    "access_time",
    "chain_id",
    "app_id",
    "page_name",
    "page_type",
    "total_time",
    "loading_time",
    "rendering_time",
    "user_id",
    "user_ip",
    "browser_type",
]

# The stored log adds the time the record reached the export.
PAGE_LOAD_COLUMNS = LOG_COLUMNS + ["received_at"]

# The three time measures, in seconds.
TIME_MEASURES = ["total_time", "loading_time", "rendering_time"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("access_time", T.TimestampNTZType()),
        T.StructField("chain_id", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("page_name", T.StringType()),
        T.StructField("page_type", T.StringType()),
        T.StructField("total_time", T.DoubleType()),
        T.StructField("loading_time", T.DoubleType()),
        T.StructField("rendering_time", T.DoubleType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_ip", T.StringType()),
        T.StructField("browser_type", T.StringType()),
    ]
)

PAGE_LOAD_SCHEMA = T.StructType(
    LOG_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType())]
)

REGISTRY_COLUMNS = ["chain_id", "app_id", "page_name", "page_type"]
