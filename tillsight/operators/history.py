"""How sales look afterwards: restated days, one currency for the group, returning customers, and what comes next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.filters import VALID_STATES
from tillsight.functions import timeparts
from tillsight.functions.money import dsum, pct, zero
from tillsight.plans.scope import Scope, add_local_columns

#: Days forecast ahead, and as many before that are forecast as a test.
HORIZON = 28
#: Average days that a weekday's own mean is mixed with, so that few observations don't decide.
PRIOR_DAYS = 30


def closing_restatement(scope: Scope) -> DataFrame:
    """Sales of each date and branch as known when the day ended, and as known now.

    An order has a few versions, so they are compared within one row per order; late ones are found by the time they
    were saved.
    """
    saved = timeparts.local_ts(F.col("write_date"), scope.f.tz)
    versions = add_local_columns(scope.pos.raw("pos_order"), scope.f.tz).where("local_date is not null")
    version = F.struct("write_date", saved.alias("saved"), "local_date", "state", "config_id", "amount_total")
    orders = versions.groupBy("id").agg(F.collect_set("local_date").alias("days"), F.collect_set(version).alias("versions"))
    orders = orders.select("id", F.explode("days").alias("business_date"), "versions")
    known_then = F.filter("versions", lambda v: v["saved"] < F.date_add("business_date", 1).cast("timestamp_ntz"))
    orders = orders.select("id", "business_date", F.array_max(known_then).alias("reported"), F.array_max("versions").alias("current"))

    def counted(name: str) -> Column:
        v, here = F.col(name), F.lit(1)
        entry = F.struct(v["config_id"].alias("config_id"), *[(here if name == n else F.lit(0)).alias(n) for n in ("reported", "current")], v["amount_total"].alias("amount"))
        return F.when(v["state"].isin(*VALID_STATES) & (v["local_date"] == F.col("business_date")), entry)

    entries = orders.select("id", "business_date", F.explode(F.array_compact(F.array(counted("reported"), counted("current")))).alias("e")).select("id", "business_date", "e.*")
    # Still one partition per order: no shuffle yet.
    per_order = entries.groupBy("id", "business_date", "config_id").agg(
        *[F.max(n).alias(n) for n in ("reported", "current")], *[F.sum(F.when(F.col(n) == 1, F.col("amount")).otherwise(zero())).alias(f"{n}_sales") for n in ("reported", "current")]
    )
    change = F.sum("current_sales") - F.sum("reported_sales")
    return per_order.groupBy("business_date", "config_id").agg(
        F.sum("reported").alias("reported_orders"), F.sum("reported_sales").cast("double").alias("reported_sales"),
        F.sum("current").alias("current_orders"), F.sum("current_sales").cast("double").alias("current_sales"), change.cast("double").alias("sales_change"),
        F.count_if(F.col("current") > F.col("reported")).alias("added_orders"),
        F.count_if(F.col("current") < F.col("reported")).alias("removed_orders"),
    )


def group_sales_in_one_currency(scope: Scope) -> DataFrame:
    """Sales per company and month in its own and in the group's currency, each day at its own rate.

    Orders are summed per day first: a company's orders of one day share their rate.
    """
    days = scope.orders.groupBy("company_id", "local_date").agg(F.count("*").alias("orders"), F.sum("amount_total").alias("sales"))
    rates = scope.pos.raw("res_currency_rate")
    daily = rates.groupBy("company_id", "rate_date").agg(F.max_by("rate", "id").alias("rate"))
    until = F.lead("rate_date").over(Window.partitionBy("company_id").orderBy("rate_date"))
    daily = scope.pos.small(daily.select(F.col("company_id").alias("of_company"), "rate_date", "rate", until.alias("until")), "res_currency_rate")
    valid = (F.col("company_id") == F.col("of_company")) & (F.col("local_date") >= F.col("rate_date")) & (F.col("until").isNull() | (F.col("local_date") < F.col("until")))
    currency = rates.groupBy("company_id").agg(F.max_by("currency_id", F.struct("rate_date", "id")).alias("currency_id"))
    months = days.join(daily, valid, "left").groupBy("company_id", F.trunc("local_date", "month").alias("month")).agg(
        F.sum("orders").alias("order_count"), dsum(F.col("sales")).alias("net_sales"), dsum(F.col("sales").cast("decimal(19,2)") * F.col("rate")).alias("group_sales"),
        F.sum(F.when(F.col("rate").isNull(), F.col("orders")).otherwise(0)).alias("unconverted_orders"),
    )
    return months.join(scope.pos.small(currency, "res_currency_rate"), "company_id", "left").select(
        "company_id", "month", "currency_id", "order_count", "net_sales", "group_sales", "unconverted_orders"
    )


def customer_retention(scope: Scope) -> DataFrame:
    """Of the customers who first bought in a month, those who buy again in each later month, and what they spend."""
    bought = scope.orders.where("partner_id is not null and amount_total > 0")
    months = bought.groupBy("partner_id", F.trunc("local_date", "month").alias("month")).agg(F.count("*").alias("orders"), F.sum("amount_total").alias("sales"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("partner_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.groupBy("cohort_month", since).agg(F.count("*").alias("active"), F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    # One row per month and month from here on.
    last = active.agg(F.max(F.expr("add_months(cohort_month, months_since)"))).scalar()
    cohorts = active.where("months_since = 0").select("cohort_month", F.col("active").alias("cohort_size"), last.alias("last"))
    grid = cohorts.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since"))
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active", F.lit(0)).alias("active_customers"), pct(F.coalesce("active", F.lit(0)), F.col("cohort_size")).alias("retention_percentage"),
        F.coalesce("orders", F.lit(0)).alias("order_count"), F.coalesce("sales", zero()).cast("double").alias("sales"),
    )


def branch_sales_forecast(scope: Scope) -> DataFrame:
    """Expected sales of each branch for the last four weeks, as a test, and for the next four.

    The forecast of a day is the branch's mean on that weekday, days without sales included, drawn towards its mean of
    all days.  Test days are forecast from what lies before them.
    """
    sold = scope.orders.where("config_id is not null").groupBy("config_id", "local_date").agg(F.sum("amount_total").cast("double").alias("sales"))
    ends = sold.agg(F.min("local_date").alias("first"), F.max("local_date").alias("last")).where("last is not null")
    # Both learning periods begin with the first sale; one row per period and weekday, then per branch.
    periods = ends.select("first", "last", F.explode(F.array(F.date_sub("last", HORIZON), F.col("last"))).alias("until"))
    days = periods.where(F.col("until") >= F.col("first")).select("until", F.explode(F.sequence("first", "until")).alias("day"))
    weekdays = days.groupBy("until", F.weekday("day").alias("weekday")).agg(F.count("*").alias("days"))
    length = weekdays.groupBy("until").agg(F.sum("days").alias("length"))
    learned = sold.join(F.broadcast(length), F.col("local_date") <= F.col("until"))
    means = learned.groupBy("config_id", "until").agg((F.sum("sales") / F.max("length")).alias("mean"))
    sums = learned.groupBy("config_id", "until", F.weekday("local_date").alias("weekday")).agg(F.sum("sales").alias("sum"))

    branches = sold.select("config_id").distinct()
    ahead = ends.select("last", F.explode(F.sequence(F.date_sub("last", HORIZON - 1), F.date_add("last", HORIZON))).alias("business_date"))
    ahead = ahead.withColumns({"until": F.when(F.col("business_date") > F.col("last"), F.col("last")).otherwise(F.date_sub("last", HORIZON)), "weekday": F.weekday("business_date")})
    rows = branches.join(F.broadcast(ahead)).join(F.broadcast(weekdays), ["until", "weekday"], "left").join(means, ["config_id", "until"], "left").join(sums, ["config_id", "until", "weekday"], "left")
    mean = F.coalesce("mean", F.lit(0.0))
    expected = (F.coalesce("sum", F.lit(0.0)) + PRIOR_DAYS * mean) / (F.coalesce("days", F.lit(0)) + PRIOR_DAYS)
    actual = F.when(F.col("business_date") <= F.col("last"), F.coalesce("sales", F.lit(0.0)))
    return rows.join(sold.withColumnRenamed("local_date", "business_date"), ["config_id", "business_date"], "left").select(
        "config_id", "business_date", expected.alias("forecast_sales"), actual.alias("actual_sales")
    )
