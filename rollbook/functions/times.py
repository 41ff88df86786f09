"""Expressions for UTC timestamps stored as ``timestamp_ntz``.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which
shifts times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def timestamp_literal(ts: datetime) -> Column:
    """Create a timestamp literal. A naive ``ts`` is treated as UTC."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``. Other formats or invalid dates give null."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(rf"\A{_DATE}(?: {_TIME})?\z"), trimmed.try_cast("timestamp_ntz")
    )


def format_timestamp(ts: Column) -> Column:
    """Format as a string with microseconds. Unlike a pandas timestamp, this supports year 9999."""
    text = ts.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(
        F.rpad(text, 26, ".000000")
    )


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(ts), "month")


def next_midnight(ts: Column) -> Column:
    """Return the date of the first midnight at or after the timestamp."""
    day = F.to_date(ts)
    return F.when(day.cast("timestamp_ntz") == ts, day).otherwise(F.date_add(day, 1))


def epoch_seconds(ts: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    return ((days * 24 + F.hour(ts)) * 60 + F.minute(ts)) * 60 + F.second(ts)
