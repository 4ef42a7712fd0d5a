"""Text predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_contains(col, text: str) -> Column:
    """Case-sensitive substring test; no trimming or Unicode normalisation; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.contains(F.lit(text))
