"""Parsing of day-first report times and the calendar arithmetic of the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first timestamp text: d/m/yyyy, one or more spaces, H:M, with 1-2 digit fields.
DAY_FIRST_TIMESTAMP = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) +([0-9]{1,2}):([0-9]{1,2})\z"
# Day-first date text: d/m/yyyy with nothing before or after.
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def parse_day_first_timestamp(text: Column) -> Column:
    """``timestamp_ntz`` of a ``d/m/yyyy H:M`` text; null for any other text or an impossible time.

    The shape is checked once with a regular expression; the five numbers are
    then cut out with plain substring searches (day before the first ``/``,
    month between the slashes, year after the second, hour and minute around
    the ``:`` after the last space), and an impossible date or time gives null.
    """
    after_month = F.substring_index(text, "/", -1)
    clock = F.substring_index(after_month, " ", -1)
    value = F.try_make_timestamp_ntz(
        F.substring(after_month, 1, 4).cast("int"),
        F.substring_index(F.substring_index(text, "/", 2), "/", -1).cast("int"),
        F.substring_index(text, "/", 1).cast("int"),
        F.substring_index(clock, ":", 1).cast("int"),
        F.substring_index(clock, ":", -1).cast("int"),
        F.lit(0),
    )
    return F.when(text.rlike(DAY_FIRST_TIMESTAMP), value)


def parse_day_first_date(text: Column) -> Column:
    """Date of a ``d/m/yyyy`` text; null for any other text or an impossible date."""
    value = F.try_make_timestamp_ntz(
        F.substring_index(text, "/", -1).cast("int"),
        F.substring_index(F.substring_index(text, "/", 2), "/", -1).cast("int"),
        F.substring_index(text, "/", 1).cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(text.rlike(DAY_FIRST_DATE), F.to_date(value))


def _second_of_day(value: Column) -> Column:
    return (F.hour(value) * 3600 + F.minute(value) * 60 + F.second(value)).cast("bigint")


def wallclock_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` on the wall clock (``timestamp_ntz``).

    Computed from calendar days and time of day, so the result never depends
    on the session time zone or its daylight-saving changes.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 86400 + _second_of_day(end) - _second_of_day(start)


def floored_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` rounded down (negative when end is earlier)."""
    seconds = wallclock_seconds_between(start, end)
    return F.floor(seconds / F.lit(3600)).cast("bigint")


def floored_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` rounded down."""
    seconds = wallclock_seconds_between(start, end)
    return F.floor(seconds / F.lit(86400)).cast("bigint")


def wallclock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (no time zone involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def month_start(value: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(value), "month")


def week_start(value: Column) -> Column:
    """Monday on or before a date, as a date."""
    return F.trunc(F.to_date(value), "week")


def grain_bucket(day: Column, grain: str) -> Column:
    """Time bucket of a day for a dashboard grain: the day, its Monday or its month."""
    if grain == "week":
        return week_start(day)
    if grain == "month":
        return month_start(day)
    return F.to_date(day)


def grain_bucket_expr(day: Column, grain: Column) -> Column:
    """Like :func:`grain_bucket` for a grain held in a column (unknown grains mean day)."""
    return (
        F.when(grain == F.lit("week"), week_start(day))
        .when(grain == F.lit("month"), month_start(day))
        .otherwise(F.to_date(day))
    )


def bucket_label(bucket: Column) -> Column:
    """Day-first text label of a bucket date, e.g. ``01-03-2021``."""
    return F.date_format(bucket, "dd-MM-yyyy")


def iso_date_text(value: Column) -> Column:
    return F.date_format(value, "yyyy-MM-dd")


def iso_timestamp_text(value: Column) -> Column:
    """Text of a ``timestamp_ntz`` to the second, as stored: no time zone is involved."""
    return F.substring(value.cast("string"), 1, 19)
