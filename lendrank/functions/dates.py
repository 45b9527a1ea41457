"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(day: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def days_before(timestamp: Column, cutoff: Column) -> Column:
    """Return the number of 24-hour days from `timestamp` to `cutoff`, floored, so any later timestamp is negative."""
    elapsed = cutoff - timestamp
    truncated_days = F.extract(F.lit("DAY"), elapsed)
    return (
        truncated_days - (elapsed < F.make_dt_interval(truncated_days)).cast("int")
    ).cast("long")


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given date."""
    return datetime.combine(day, time.min)


def get_month_ends(end_date: date, count: int) -> list[date]:
    """Return the last `count` month-end dates on or before `end_date`, in ascending order."""
    month_ends = []
    current_date = end_date + timedelta(days=1)
    for _ in range(count):
        current_date = current_date.replace(day=1) - timedelta(days=1)
        month_ends.append(current_date)
    return month_ends[::-1]
