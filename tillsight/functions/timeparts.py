"""Local calendar parts of UTC wall-clock timestamps.

Sale times are stored as UTC wall clock without a zone (``timestamp_ntz``).
Shops report in their own zone, so every day, hour, weekday and week is taken
from the zone-shifted value.  ``convert_timezone`` keeps the NTZ type and
applies daylight saving where the zone has it; nothing here depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_ts(ts: Column, tz: str) -> Column:
    """UTC wall clock -> wall clock in ``tz`` (still ``timestamp_ntz``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def local_date(ts: Column, tz: str) -> Column:
    return F.to_date(local_ts(ts, tz))


def day_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def year_label(d: Column) -> Column:
    return F.date_format(d, "yyyy")


def iso_week_label(d: Column) -> Column:
    """ISO week-year, '-', two-digit ISO week ('2026-53')."""
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def iso_weekday(d: Column) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.extract(F.lit("DOW_ISO"), d).cast("int")


def day_name(d: Column) -> Column:
    """English weekday name, unpadded ('Monday')."""
    return F.date_format(d, "EEEE")


def day_abbr(d: Column) -> Column:
    return F.date_format(d, "E")


def hour_label(hour: Column) -> Column:
    """'09:00' from an hour number."""
    return F.format_string("%02d:00", hour)


def period_label(local_day: Column, grouping: str) -> Column:
    """Trend period label of a local date; unknown groupings fall back to day."""
    if grouping == "week":
        return iso_week_label(local_day)
    if grouping == "month":
        return month_label(local_day)
    if grouping == "year":
        return year_label(local_day)
    return day_label(local_day)
