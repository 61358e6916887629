"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later − earlier) in hours, as a fraction."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3.6e9)


# 1995-01-01 00:00:00 UTC in epoch seconds: ratings given before it are not plausible.
EARLIEST_RATING_EPOCH = 788_918_400


def earliest_rating_time() -> Column:
    """The earliest plausible rating time as a timestamp literal, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(EARLIEST_RATING_EPOCH))
