"""Payment reports: per method, per payment type, per branch/cashier/date, per order.

Payments are joined to their orders on the order id and de-duplicated on
``(order id, payment id)``; every per-order step below (method names per
order, distinct order counts) reuses that partitioning.  Shares divide by
the total taken as a scalar subquery (its own partial/final aggregate), never
by an unpartitioned window over data that can grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.labels import NO_BRANCH, NO_CASHIER
from tillsight.functions.money import dsum, pct, safe_div
from tillsight.operators import measures as m
from tillsight.plans.scope import Scope


def _summary_payments(scope: Scope) -> DataFrame:
    """Payments of the summary: with a method list, only payments by those methods count."""
    p = scope.payments
    if scope.f.methods:
        p = p.where(F.col("payment_method_id").isin(list(scope.f.methods)))
    return p


def payment_group(scope: Scope) -> DataFrame:
    """Per method: name, journal (0 if none), amount, distinct orders, payment type."""
    g = _summary_payments(scope).groupBy(*scope.by, "payment_method_id").agg(
        dsum(F.col("amount")).alias("amount"),
        F.countDistinct("order_id").cast("bigint").alias("order_count"),
    )
    return g.join(scope.methods, "payment_method_id").select(
        *scope.by,
        "payment_method_id",
        "payment_method_name",
        F.coalesce(F.col("journal_id"), F.lit(0).cast("bigint")).alias("journal_id"),
        "amount",
        "order_count",
        "method_type",
    )


def with_share(df: DataFrame, value: str, out: str = "percentage", by: tuple[str, ...] = ()) -> DataFrame:
    """``out`` = value / Σ value x 100 (0 when the sum is 0), the sum as a scalar subquery or over each value of ``by``."""
    total = F.sum(value).over(Window.partitionBy(*by)) if by else df.agg(F.sum(value)).scalar()
    return df.withColumn(out, pct(F.col(value), total))


def payment_methods(scope: Scope) -> DataFrame:
    """Payment method summary with each method's share of all payments."""
    return with_share(payment_group(scope), "amount", by=scope.by).select(
        *scope.by, "payment_method_id", "payment_method_name", "journal_id", "amount", "order_count", "method_type", "percentage"
    )


def payment_category_summary(scope: Scope) -> DataFrame:
    """Payments rolled up to cash / bank / mobile / other (order counts are summed per method)."""
    per_type = payment_group(scope).groupBy(*scope.by, "method_type").agg(
        F.sum("amount").alias("amount"), F.sum("order_count").cast("bigint").alias("order_count")
    )
    return with_share(per_type, "amount", by=scope.by).orderBy(F.desc("amount"), F.asc("method_type"))


def payment_by(scope: Scope, kind: str) -> DataFrame:
    """Amount and distinct orders per (branch name | cashier label | local date, method name)."""
    p = scope.added_payments
    if kind == "branch":
        p = p.join(scope.branches, "config_id", "left").withColumn(
            "group_label", F.coalesce(F.col("branch_name"), F.lit(NO_BRANCH))
        )
    elif kind == "cashier":
        p = p.join(scope.cashiers, "user_id", "left").withColumn(
            "group_label", F.coalesce(F.col("cashier_name"), F.lit(NO_CASHIER))
        )
    else:
        p = p.withColumn("group_label", F.date_format("local_date", "yyyy-MM-dd"))
    return p.groupBy(*scope.by, "group_label", "payment_method_name").agg(
        dsum(F.col("amount")).alias("amount"), scope.paying_orders().alias("order_count")
    )


def order_payment_names(scope: Scope) -> DataFrame:
    """Per order: names of its payments' methods (one per payment), code-point sorted, ', '-joined."""
    return scope.payments.groupBy("order_id").agg(
        F.array_join(F.array_sort(F.collect_list("payment_method_name")), ", ").alias("payment_methods")
    )


def payment_donut_slices(scope: Scope, slices: int = 6, start: float = 25.0) -> DataFrame:
    """Donut slices of the first ``slices`` methods: share and running start offset."""
    per = scope.payments.groupBy("payment_method_id").agg(dsum(F.col("amount")).alias("amount"))
    per = with_share(per, "amount", "length")
    order = [F.desc("amount"), F.asc("payment_method_id")]
    top = m.ranked(per, order, slices, "n")
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return top.select(
        (F.col("n") - 1).cast("int").alias("slice_index"),
        "payment_method_id",
        "amount",
        "length",
        (F.lit(start) - F.coalesce(F.sum("length").over(before), F.lit(0.0))).alias("offset"),
    )


def grouped_payment_method(scope: Scope) -> DataFrame:
    """Payment methods in the grouped-report shape, with their share of all payments."""
    g = with_share(payment_group(scope), "amount")
    a = F.col("amount")
    g = g.select(
        F.col("payment_method_name").alias("group_label"),
        "payment_method_id",
        a.alias("total_sales"),
        a.alias("net_sales"),
        "order_count",
        F.lit(0.0).alias("quantity_sold"),
        F.lit(True).alias("quantity_not_applicable"),
        F.lit(0.0).alias("tax"),
        F.when(a < 0, -a).otherwise(F.lit(0.0)).alias("refunds"),
        F.lit(0.0).alias("discounts"),
        safe_div(a, F.col("order_count")).alias("average_order_value"),
        "percentage",
    )
    out = m.ranked(g, [F.desc("total_sales"), F.asc("payment_method_id")], None)
    return out.select(F.col("rank").cast("int"), *[c for c in g.columns])
