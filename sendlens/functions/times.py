"""Parsing of landed text times into UTC wall-clock timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that ends in a zone designator: Z, +hh:mm, -hh:mm, +hhmm or -hhmm.
ZONED_TEXT = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def utc_timestamp(text: Column | str) -> Column:
    """Parse landed time text into a TIMESTAMP_NTZ holding the UTC wall clock.

    Plain text such as ``2025-03-01 09:00:00`` is already UTC and is read as is.
    ISO text with an offset (``2025-03-01T09:00:00-05:00``) is converted to UTC.
    The result does not depend on the session time zone. Unreadable text gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    s = F.trim(col)
    # Counted from the epoch: going over the session's wall clock would shift times at clock changes.
    zoned = F.timestamp_add("MICROSECOND", F.unix_micros(s.try_cast("timestamp")), F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.when(s.rlike(ZONED_TEXT), zoned).otherwise(s.try_cast("timestamp_ntz"))


def utc_date(text: Column | str) -> Column:
    """UTC calendar date of landed time text."""
    return F.to_date(utc_timestamp(text))


def midnight(day: Column) -> Column:
    """A DATE as the TIMESTAMP_NTZ of its midnight."""
    return day.cast("timestamp_ntz")


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``yyyy-MM-dd`` or ``yyyyMMdd`` text, or a date; raise on anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    for fmt in ("%Y-%m-%d", "%Y%m%d"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"unreadable date: {value!r}")


def report_range(
    as_of: str | dt.date | None = None,
    days: int = 30,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> tuple[dt.date, dt.date]:
    """Resolve a report range of whole dates.

    Explicit ``start`` and ``end`` win when both are given; reversed dates are
    swapped. Otherwise the range is the trailing ``days`` up to ``as_of``:
    ``(as_of - days, as_of)``. ``as_of`` is required in that case so that a
    rerun of the same job gives the same range.
    """
    if start is not None and end is not None:
        a, b = as_date(start), as_date(end)
        return (a, b) if a <= b else (b, a)
    if as_of is None:
        raise ValueError("give both start and end, or as_of")
    stop = as_date(as_of)
    return stop - dt.timedelta(days=int(days)), stop
