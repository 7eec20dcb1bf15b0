"""Refund and discount breakdowns by cashier, waiter, product, category, branch or date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import neg_abs
from tillsight.operators import measures as m
from tillsight.operators.groupings import ENTITY_KEYS, FALLBACK, entity_labels, group_rows, period_key
from tillsight.plans.scope import Scope

BREAKDOWNS = ("cashier", "waiter", "product", "category", "branch", "date")
#: Rows that each kind of table has at most.
LIMITS = {"refund": 50, "discount": 20}


def _is_refund() -> Column:
    return (F.col("price_subtotal_incl") < 0) | (F.col("qty") < 0) | (F.col("amount_total") < 0)


def _finish(g: DataFrame, kind: str, value: str, limit: int) -> DataFrame:
    g = g.withColumnRenamed("group_id", "id").withColumnRenamed("group_label", "name")
    if kind == "date":
        g = g.withColumn("id", F.lit(0).cast("bigint"))
        order = [F.desc(value), F.asc("name")]
    else:
        order = [F.desc(value), F.asc_nulls_first("id")]
    return m.ranked(g, order, limit)


def refund_by(scope: Scope, kind: str, limit: int = LIMITS["refund"]) -> DataFrame:
    """Refund lines (negative amount or quantity, or a refund order) per group: amount, quantity, orders."""
    ln = scope.filtered_lines.where(_is_refund())
    g = group_rows(
        scope,
        ln,
        "day" if kind == "date" else kind,
        [
            m.refund_amount().alias("refund_amount"),
            m.refund_quantity().alias("refund_quantity"),
            F.countDistinct("order_id").cast("bigint").alias("order_count"),
        ],
        product_code_fallback=False,
    )
    return _finish(g, kind, "refund_amount", limit).select(
        F.col("rank").cast("int"), "id", "name", "refund_amount", "refund_quantity", "order_count"
    )


def discount_by(scope: Scope, kind: str, limit: int = LIMITS["discount"]) -> DataFrame:
    """Discount given on discounted lines per group."""
    ln = scope.lines_where(F.col("discount") > 0)
    g = group_rows(
        scope,
        ln,
        "day" if kind == "date" else kind,
        [m.discount_sum().alias("discount_amount")],
        product_code_fallback=False,
    )
    return _finish(g, kind, "discount_amount", limit).select(F.col("rank").cast("int"), "id", "name", "discount_amount")


def all_breakdowns(scope: Scope) -> DataFrame:
    """All twelve refund and discount tables from one pass over the lines; ``section`` names a row's table.

    Every line counts once for each grouping.  Lines are first summed per group and order, which needs no shuffle
    as they lie together by order, so that distinct orders become a plain count.  Columns that a table doesn't have
    are null in its rows.
    """
    ln = scope.filtered_lines.where(_is_refund() | (F.col("discount") > 0))
    day = period_key("day")[0]
    groups = [F.struct(F.lit(kind).alias("kind"), (F.lit(0) if kind == "date" else F.col(ENTITY_KEYS[kind])).cast("long").alias("id"), (day if kind == "date" else F.lit(None)).cast("string").alias("day")) for kind in BREAKDOWNS]
    keys = [*scope.by, "kind", "id", "day"]
    ln = ln.select(
        *scope.by, "order_id", F.explode(F.array(*groups)).alias("group"), _is_refund().alias("refunded"), (F.col("discount") > 0).alias("discounted"),
        neg_abs(F.col("price_subtotal_incl")).alias("refund"), neg_abs(F.col("qty")).alias("quantity"), m.line_discount().alias("discount"),
    ).select("*", "group.*")
    per_order = ln.groupBy(*keys, "order_id").agg(
        F.max("refunded").alias("refunded"), F.max("discounted").alias("discounted"), *[F.sum(c).alias(c) for c in ("refund", "quantity", "discount")]
    )
    g = per_order.groupBy(*keys).agg(
        F.count_if("refunded").alias("orders"), F.max("discounted").alias("discounted"), *[F.sum(c).cast("double").alias(c) for c in ("refund", "quantity", "discount")]
    )
    labels = reduce(DataFrame.unionByName, [
        entity_labels(scope, kind, product_code_fallback=False).select(F.lit(kind).alias("kind"), F.col("group_id").alias("id"), "label") for kind in BREAKDOWNS if kind != "date"
    ])
    unknown = F.create_map(*[F.lit(text) for kind in BREAKDOWNS if kind != "date" for text in (kind, FALLBACK[kind])])
    g = g.join(labels, ["kind", "id"], "left").withColumn("name", F.coalesce("day", "label", unknown[F.col("kind")]))

    no_sum, no_count = F.lit(None).cast("double"), F.lit(None).cast("long")
    refunds = F.struct(F.lit("refund").alias("table"), F.col("refund").alias("value"), F.col("refund").alias("refund_amount"), F.col("quantity").alias("refund_quantity"), F.col("orders").alias("order_count"), no_sum.alias("discount_amount"))
    discounts = F.struct(F.lit("discount").alias("table"), F.col("discount").alias("value"), no_sum.alias("refund_amount"), no_sum.alias("refund_quantity"), no_count.alias("order_count"), F.col("discount").alias("discount_amount"))
    tables = F.array_compact(F.array(F.when(F.col("orders") > 0, refunds), F.when(F.col("discounted"), discounts)))
    rows = g.select(*scope.by, "kind", "id", "name", F.explode(tables).alias("t")).select("*", "t.*")
    order = Window.partitionBy(*scope.by, "table", "kind").orderBy(F.desc("value"), F.asc_nulls_first("id"), "name")
    rows = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.when(F.col("table") == "refund", LIMITS["refund"]).otherwise(LIMITS["discount"]))
    return rows.select(
        *scope.by, F.concat_ws("_by_", "table", "kind").alias("section"), "rank", "id", "name", "refund_amount", "refund_quantity", "order_count", "discount_amount"
    )
