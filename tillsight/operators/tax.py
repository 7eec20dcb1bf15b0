"""Tax reports: per branch name, local date, session name and product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.labels import NO_BRANCH, NO_SESSION
from tillsight.functions.money import dsum, safe_div
from tillsight.plans.scope import Scope


def tax_by(scope: Scope, kind: str) -> DataFrame:
    """Tax and order count per branch name, local date or session name (equal names merge)."""
    if kind == "branch":
        o = scope.orders.join(scope.branches, "config_id", "left")
        label = F.coalesce(F.col("branch_name"), F.lit(NO_BRANCH))
    elif kind == "session":
        o = scope.orders.join(scope.sessions.select("session_id", "session_name"), "session_id", "left")
        label = F.coalesce(F.col("session_name"), F.lit(NO_SESSION))
    else:
        o = scope.orders
        label = F.date_format("local_date", "yyyy-MM-dd")
    return (
        o.groupBy(*scope.by, label.alias("group_label"))
        .agg(dsum(F.col("amount_tax")).alias("tax_amount"), F.count(F.lit(1)).cast("bigint").alias("order_count"))
        .orderBy(*scope.by, "group_label")
    )


def tax_summary(scope: Scope) -> DataFrame:
    """Tax collected and orders per branch name."""
    return tax_by(scope, "branch").withColumnRenamed("group_label", "branch_name")


def tax_by_category(scope: Scope) -> DataFrame:
    """Mean order tax per line for each category label, with distinct orders.

    Each line carries its whole order's tax, so an order with lines in two
    categories counts in both (a mean, not an allocation).
    """
    return (
        scope.filtered_lines.groupBy(F.col("category_label").alias("group_label"))
        .agg(
            safe_div(F.sum("amount_tax"), F.count(F.lit(1))).alias("tax_amount"),
            F.countDistinct("order_id").cast("bigint").alias("order_count"),
        )
        .orderBy(F.desc("tax_amount"), "group_label")
    )
