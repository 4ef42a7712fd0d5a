"""End-to-end plans: each reads the tables it needs from a folder and returns a DataFrame.

Functions named like the queries take `(spark, data_dir, ...)`, where
`data_dir` holds one Parquet folder or file per table (`<data_dir>/<table>.parquet`).
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of the DuckDB reference query `<name>.sql` kept beside the plans."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
