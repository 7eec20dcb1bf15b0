"""Sales targets: progress for the filtered period, and target list totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import dsum, pct, safe_div, zero
from tillsight.operators import measures as m
from tillsight.plans.scope import Scope

TARGET_GROUPS = {"branch": "pos_config_id", "cashier": "cashier_id", "waiter": "waiter_id", "company": "company_id"}


def overlapping_targets(scope: Scope) -> DataFrame:
    """Active targets overlapping the period, limited like the orders by the id lists.

    A target not tied to a company (branch, cashier, waiter) applies whatever
    company (branch, cashier, waiter) list the filter names.  Amounts are not prorated.
    """
    f = scope.f
    t = scope.pos.raw("pos_sales_target")
    cond = F.col("active") & (F.col("date_start") <= F.lit(f.date_to)) & (F.col("date_end") >= F.lit(f.date_from))
    if f.companies:
        cond &= F.col("company_id").isNull() | F.col("company_id").isin(list(f.companies))
    for ids, column in ((f.branches, "pos_config_id"), (f.cashiers, "cashier_id"), (f.waiters, "waiter_id")):
        if ids:
            cond &= F.col(column).isNull() | F.col(column).isin(list(ids))
    return t.where(cond)


def target_summary(scope: Scope) -> DataFrame:
    """Target vs actual: amount, orders and average order value, remaining and required daily pace."""
    f = scope.f
    t = overlapping_targets(scope)
    if scope.by:
        # A target without a branch counts for each of them: the list of branches is small, and so is that of targets.
        branches = scope.pos.raw("pos_config").select(F.col("id").alias("of_branch"))
        t = branches.join(F.broadcast(t), F.coalesce("pos_config_id", "of_branch") == F.col("of_branch"), "left")
    t = scope.summed(
        t,
        F.count("id").cast("bigint").alias("target_count"),
        dsum(F.col("target_amount")).alias("monthly_target"),
        F.coalesce(F.sum("target_orders"), F.lit(0)).cast("bigint").alias("target_orders"),
        safe_div(F.sum("target_avg_order_value"), F.count("id")).alias("target_avg_order_value"),
    )
    a = scope.summed(
        scope.orders, dsum(F.col("amount_total")).alias("actual_sales"), F.count(F.lit(1)).cast("bigint").alias("actual_orders"))
    days_left = F.greatest(F.datediff(F.lit(f.date_to), F.lit(f.as_of)) + 1, F.lit(1))
    row = m.with_parts(t, a, by=scope.by).withColumns(
        {
            "actual_avg_order_value": safe_div(F.col("actual_sales"), F.col("actual_orders")),
            "remaining_target": F.greatest(F.col("monthly_target") - F.col("actual_sales"), F.lit(0.0)),
        }
    )
    return row.select(
        *scope.by,
        "target_count",
        "monthly_target",
        "actual_sales",
        pct(F.col("actual_sales"), F.col("monthly_target")).alias("achievement_percentage"),
        "remaining_target",
        safe_div(F.col("remaining_target"), days_left).alias("required_average_daily_sales"),
        "target_orders",
        "actual_orders",
        pct(F.col("actual_orders"), F.col("target_orders")).alias("orders_target_achievement"),
        "target_avg_order_value",
        "actual_avg_order_value",
        pct(F.col("actual_avg_order_value"), F.col("target_avg_order_value")).alias("avg_order_value_target_achievement"),
    )


def target_progress(scope: Scope) -> DataFrame:
    """Each active target against the sales of its own dates, company, branch, cashier and waiter.

    Orders are first summed per date and staff, so the join with the targets of a company meets days, not orders.
    """
    sales = scope.orders.groupBy("company_id", "local_date", "config_id", "user_id", "employee_id").agg(
        F.sum("amount_total").alias("sales"), F.count(F.lit(1)).alias("orders")
    )
    t = scope.pos.raw("pos_sales_target").where("active").alias("t")
    cond = (F.col("t.company_id") == F.col("s.company_id")) & F.col("s.local_date").between(F.col("t.date_start"), F.col("t.date_end"))
    for named, column in (("pos_config_id", "config_id"), ("cashier_id", "user_id"), ("waiter_id", "employee_id")):
        cond &= F.col(f"t.{named}").isNull() | (F.col(f"t.{named}") == F.col(f"s.{column}"))
    hits = sales.alias("s").join(scope.pos.small(t, "pos_sales_target"), cond).groupBy(F.col("t.id").alias("id"))
    actual = hits.agg(F.sum("sales").alias("sales"), F.sum("orders").alias("orders"))
    rows = t.join(actual, "id", "left").withColumns({"sales": F.coalesce("sales", zero()), "orders": F.coalesce("orders", F.lit(0))})
    average = safe_div(F.col("sales"), F.col("orders"))
    return rows.select(
        F.col("id").alias("target_id"),
        "currency_id",
        F.col("target_amount").cast("double").alias("target_amount"),
        F.col("sales").cast("double").alias("actual_sales"),
        F.col("orders").cast("bigint").alias("actual_orders"),
        average.alias("actual_avg_order_value"),
        pct(F.col("sales"), F.col("target_amount")).alias("achievement_percentage"),
        F.greatest(F.col("target_amount") - F.col("sales"), zero()).cast("double").alias("remaining_target"),
        pct(F.col("orders"), F.col("target_orders")).alias("orders_target_achievement"),
        pct(average, F.col("target_avg_order_value")).alias("avg_order_value_target_achievement"),
    )


def target_totals(scope: Scope, grouping: str = "branch") -> DataFrame:
    """Active targets per branch / cashier / waiter / company, plus a grand-total row."""
    col = TARGET_GROUPS.get(grouping, "pos_config_id")
    t = scope.pos.raw("pos_sales_target").where(F.col("active")).withColumn("group_id", F.col(col))
    g = t.rollup("group_id").agg(
        F.grouping("group_id").alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("target_count"),
        dsum(F.col("target_amount")).alias("target_amount"),
        F.coalesce(F.sum("target_orders"), F.lit(0)).cast("bigint").alias("target_orders"),
    )
    return g.select(
        (F.col("_g") == 1).alias("is_total"), "group_id", "target_count", "target_amount", "target_orders"
    ).orderBy("is_total", F.asc_nulls_first("group_id"))

