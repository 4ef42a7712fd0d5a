"""Decimal rounding used for every reported statistic and limit."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def r4(col, digits: int = 4) -> Column:
    """Round a double to `digits` decimals, halves away from zero.

    The value first goes through a DECIMAL(28, 10) so that a double such as
    0.28445 (stored as 0.2844499...) rounds as it prints, the same way on every
    engine.  NaN, infinities and magnitudes beyond the decimal range fall back
    to plain double rounding instead of failing under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    via_decimal = F.round(c.cast("decimal(28,10)"), digits).cast("double")
    return F.when(F.abs(c) < F.lit(1e17), via_decimal).otherwise(F.round(c, digits))
