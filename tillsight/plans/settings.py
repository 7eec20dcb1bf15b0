"""Stored settings: the dashboard's first view, its refresh interval and its switches."""

from __future__ import annotations

from datetime import date, datetime, timezone
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.filters import DEFAULT_TZ, VALID_STATES
from tillsight.functions import timeparts
from tillsight.sources.tables import PosTables

#: Setting -> what applies without it.
DEFAULTS = {
    "default_date_range": "today", "default_report_timezone": DEFAULT_TZ, "default_pos_config_id": "0", "auto_refresh_interval": "60",
    "enable_target_cards": "True", "enable_waiter_analytics": "True", "enable_cashier_analytics": "True",
}
#: Shortest refresh interval in seconds.
LEAST_INTERVAL = 30


def _number(value: Column, default: int) -> Column:
    whole = F.when(F.trim(value).rlike(r"^[+-]?[0-9]+$"), F.trim(value).try_cast("bigint"))
    return F.coalesce(whole, F.lit(default).cast("bigint"))


def opening_view(pos: PosTables, today: date | None = None) -> DataFrame:
    """The filter values of the first view and the other settings, as one row.

    Of several rows of a setting that with the largest id holds; one that is missing or empty has its default, as have a
    zone that doesn't exist and a number that isn't whole.  ``today`` is by default the present date in the zone.
    """
    stored = pos.raw("pos_setting")
    last = [F.max_by(F.when(F.col("key") == key, F.col("value")), F.when(F.col("key") == key, F.col("id"))).alias(key) for key in DEFAULTS]
    row = stored.agg(*last).select(*[F.coalesce(F.nullif(key, F.lit("")), F.lit(default)).alias(key) for key, default in DEFAULTS.items()])
    zone = F.when(F.col("default_report_timezone").isin(sorted(available_timezones())), F.col("default_report_timezone")).otherwise(F.lit(DEFAULT_TZ))
    now = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    row = row.withColumn("zone", zone)
    row = row.withColumn("today", F.lit(today) if today else F.to_date(F.convert_timezone(F.lit("UTC"), F.col("zone"), now)))

    t, chosen = F.col("today"), F.col("default_date_range")
    monday = F.date_sub(t, timeparts.iso_weekday(t) - 1)
    month, year = (F.trunc(t, unit).cast("date") for unit in ("month", "year"))
    periods = {
        "yesterday": (F.date_sub(t, 1), F.date_sub(t, 1)), "this_week": (monday, F.date_add(monday, 6)), "last_week": (F.date_sub(monday, 7), F.date_sub(monday, 1)),
        "this_month": (month, F.last_day(t)), "last_month": (F.add_months(month, -1), F.date_sub(month, 1)), "this_year": (year, F.date_sub(F.add_months(year, 12), 1)),
    }
    start, end = t, t
    for name, (first, last_day) in periods.items():
        start, end = F.when(chosen == name, first).otherwise(start), F.when(chosen == name, last_day).otherwise(end)
    branch = _number(F.col("default_pos_config_id"), 0)
    seconds = F.least(F.greatest(_number(F.col("auto_refresh_interval"), 60), F.lit(LEAST_INTERVAL)), F.lit(2**31 - 1))
    return row.select(
        chosen.alias("date_range"), start.alias("date_start"), end.alias("date_end"), F.col("zone").alias("timezone"),
        F.when(branch != 0, F.array(branch)).otherwise(F.array().cast("array<bigint>")).alias("pos_config_ids"),
        F.lit("incl").alias("report_basis"), F.lit("day").alias("group_by"), F.array(*map(F.lit, VALID_STATES)).alias("order_state"),
        seconds.cast("int").alias("auto_refresh_interval"), *[(F.col(key) == "True").alias(key) for key in DEFAULTS if key.startswith("enable_")],
    )
