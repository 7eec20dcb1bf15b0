"""Grouping registry shared by the grouped report and the refund/discount breakdowns.

A grouping is either an *entity* (cashier, waiter, product, category, branch,
session): rows are aggregated by the entity id alone and the display label
is attached afterwards from a broadcast dimension, so equal labels with
different ids stay apart; or a *period* of the local sale time (day, week,
month, year, hour, weekday): the label is computed on the rows and is the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import labels, timeparts
from tillsight.plans.scope import Scope

# Entity grouping -> id column on lines and orders.
ENTITY_KEYS = {
    "cashier": "user_id",
    "waiter": "employee_id",
    "product": "product_id",
    "category": "category_id",
    "branch": "config_id",
    "session": "session_id",
}

PERIODS = ("day", "date", "week", "month", "year", "hour", "weekday")

GROUPINGS = ("day", "week", "month", "year", "product", "category", "cashier", "waiter", "branch", "hour", "weekday", "session")


def period_key(kind: str) -> tuple[Column, Column]:
    """(label, id) of a period grouping on rows carrying ``local_ts`` / ``local_date``."""
    d = F.col("local_date")
    if kind == "week":
        return timeparts.iso_week_label(d), F.lit(None).cast("bigint")
    if kind == "month":
        return timeparts.month_label(d), F.lit(None).cast("bigint")
    if kind == "year":
        return timeparts.year_label(d), F.lit(None).cast("bigint")
    if kind == "hour":
        return timeparts.hour_label(F.hour("local_ts")), F.lit(None).cast("bigint")
    if kind == "weekday":
        return timeparts.day_name(d), timeparts.iso_weekday(d).cast("bigint")
    return timeparts.day_label(d), F.lit(None).cast("bigint")


def entity_labels(scope: Scope, kind: str, *, product_code_fallback: bool = True) -> DataFrame:
    """(group_id, label) for every known entity of ``kind`` (broadcast when small)."""
    if kind == "cashier":
        return scope.cashiers.select(F.col("user_id").alias("group_id"), F.col("cashier_name").alias("label"))
    if kind == "waiter":
        return scope.waiters.select(F.col("employee_id").alias("group_id"), F.col("waiter_name").alias("label"))
    if kind == "branch":
        return scope.branches.select(F.col("config_id").alias("group_id"), F.col("branch_name").alias("label"))
    if kind == "session":
        return scope.sessions.select(F.col("session_id").alias("group_id"), F.col("session_name").alias("label"))
    if kind == "product":
        col = "product_label" if product_code_fallback else "product_name_only"
        return scope.products.select(F.col("product_id").alias("group_id"), F.col(col).alias("label"))
    if kind == "category":
        c = scope.pos.raw("product_category").select(
            F.col("id").alias("group_id"), F.coalesce("complete_name", "name").alias("label")
        )
        return scope.pos.small(c, "product_category")
    raise ValueError(f"not an entity grouping: {kind}")


FALLBACK = {
    "cashier": labels.NO_CASHIER,
    "waiter": labels.NO_WAITER,
    "branch": labels.NO_BRANCH,
    "session": labels.NO_SESSION,
    "product": labels.PRODUCT,
    "category": labels.NO_CATEGORY,
}


def group_rows(scope: Scope, rows: DataFrame, kind: str, aggs: list[Column], *, product_code_fallback: bool = True) -> DataFrame:
    """Aggregate ``rows`` by grouping ``kind``; returns the scope's ``by``, group_id, group_label and the aggregates."""
    if kind in ENTITY_KEYS:
        g = rows.groupBy(*scope.by, F.col(ENTITY_KEYS[kind]).alias("group_id")).agg(*aggs)
        lab = entity_labels(scope, kind, product_code_fallback=product_code_fallback)
        g = g.join(lab, "group_id", "left")
        return g.withColumn("group_label", F.coalesce(F.col("label"), F.lit(FALLBACK[kind]))).drop("label")
    label, gid = period_key(kind)
    return rows.groupBy(*scope.by, label.alias("group_label"), gid.alias("group_id")).agg(*aggs)
