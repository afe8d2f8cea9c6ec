"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_timestamp_lit(value) -> Column:
    """A timestamp literal given as an aware datetime or an ISO text in UTC."""
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return F.to_timestamp(F.lit(text))
