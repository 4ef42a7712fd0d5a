"""Timestamps to and from fixed-layout text, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_timestamps(col, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as text; fractions of a second are dropped, NULL stays NULL."""
    return F.date_format(_col(col), pattern)


def parse_compact_minutes(col) -> Column:
    """Read 12-digit yyyyMMddHHmm text into TIMESTAMP_NTZ; anything else becomes NULL.

    The shape is checked first (exactly twelve ASCII digits), then the text is
    rebuilt as an ISO literal and cast with try_cast, so impossible dates or
    hours give NULL rather than an error.
    """
    c = _col(col)
    iso = F.concat(
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
        F.substring(c, 7, 2), F.lit(" "), F.substring(c, 9, 2), F.lit(":"),
        F.substring(c, 11, 2), F.lit(":00"),
    )
    return F.when(c.rlike(r"^[0-9]{12}\z"), iso.try_cast("timestamp_ntz"))


def parse_timestamps(col, strict: bool = False) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text into TIMESTAMP_NTZ.

    Lenient mode (the default) turns text of any other shape, or an impossible
    date, into NULL; strict mode raises on it, as a hand-entered run date should.
    """
    c = _col(col)
    if strict:
        return F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        c.try_cast("timestamp_ntz"),
    )


def calendar_quarter(col) -> Column:
    """Calendar quarter 1..4 of a date or timestamp."""
    return F.quarter(_col(col))
