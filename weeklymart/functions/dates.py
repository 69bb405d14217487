"""Date expressions for DATE and TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(column: str) -> Column:
    """Return the Monday of the week as a date."""
    return F.trunc(F.to_date(column), "week")


def month_start(column: str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(column), "month")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add(
        "microsecond",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def calendar_fields(column: str) -> dict[str, Column]:
    """Return the date dimension attributes. `day_of_week` ranges from 0 (Sunday) to 6 (Saturday)."""
    fields = {
        "cal_year": F.year(column),
        "cal_month": F.month(column),
        "cal_day": F.dayofmonth(column),
        "day_of_week": F.dayofweek(column) - 1,
    }
    return {name: field.cast("bigint") for name, field in fields.items()}
