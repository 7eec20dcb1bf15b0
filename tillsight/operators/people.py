"""Staff reports: waiter and cashier rankings and the cashier payment mix.

Cashier figures come from three inputs (orders, all lines of those orders,
payments); each is aggregated to one row per cashier on its own and the
results are joined on the cashier id with null-safe equality, so no join ever
multiplies order rows by line or payment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.labels import NO_CASHIER, NO_WAITER
from tillsight.functions.money import dsum, neg_abs, safe_div, zero
from tillsight.operators import measures as m
from tillsight.plans.scope import Scope


def _waiter_groups(scope: Scope) -> DataFrame:
    if scope.sold_orders is not None:
        g = scope.sold_orders.groupBy(*scope.by, "employee_id").agg(
            dsum(F.col("basis_net")).alias("total_sales"),
            F.count(F.lit(1)).alias("orders"),
            *[dsum(F.col(name)).alias(name) for name in ("quantity_sold", "refunds", "discounts")],
        )
    else:
        g = scope.filtered_lines.groupBy(*scope.by, "employee_id").agg(
            dsum(m.line_basis(scope.f.basis)).alias("total_sales"),
            F.countDistinct("order_id").cast("bigint").alias("orders"),
            m.quantity().alias("quantity_sold"),
            m.refund_amount().alias("refunds"),
            m.discount_sum().alias("discounts"),
        )
    g = g.join(scope.waiters, "employee_id", "left").withColumn(
        "waiter_name", F.coalesce(F.col("waiter_name"), F.lit(NO_WAITER))
    )
    return g.withColumn("average_order_value", safe_div(F.col("total_sales"), F.col("orders"))).withColumnRenamed(
        "employee_id", "waiter_id"
    )


def _waiter_ranked(scope: Scope, limit: int) -> DataFrame:
    return m.ranked(_waiter_groups(scope), [F.desc("total_sales"), F.asc_nulls_first("waiter_id")], limit, by=scope.by)


def waiter_performance(scope: Scope, limit: int = 50) -> DataFrame:
    """Waiters by line sales with orders, quantity, refunds, discounts, average order."""
    return _waiter_ranked(scope, limit).select(
        *scope.by,
        F.col("rank").cast("int"),
        "waiter_id",
        "waiter_name",
        "total_sales",
        F.col("orders").alias("total_orders"),
        "quantity_sold",
        "refunds",
        "discounts",
        "average_order_value",
    )


def closing_waiter_rows(scope: Scope, limit: int = 500) -> DataFrame:
    """Waiter table of the closing report (up to 500 waiters)."""
    return _waiter_ranked(scope, limit).select(
        F.col("rank").cast("int"),
        "waiter_id",
        "waiter_name",
        "total_sales",
        "orders",
        "quantity_sold",
        "refunds",
        "discounts",
        "average_order_value",
    )


def _cashier_groups(scope: Scope) -> DataFrame:
    """Per cashier (null user = one group): collected, sales, orders, refunds, discounts.

    Every line of an order counts for its discount (unknown products too); the
    lines are summed per order first and joined to the orders once, so the
    whole ranking is one aggregation over one row per order.
    """
    if scope.sums:
        o = scope.sums["orders"].withColumnsRenamed({"all_discounts": "disc", "all_quantity": "order_qty"})
    else:
        per_order = scope.per_order_lines(
            F.sum(m.line_discount()).alias("disc"), F.sum("qty").alias("order_qty"), known_product=False, line_test=False
        )
        o = scope.orders.withColumnRenamed("id", "order_id").join(per_order, "order_id", "left")
    o = o.withColumn("order_qty", F.coalesce("order_qty", zero()))
    g = o.groupBy(*scope.by, "user_id").agg(
        dsum(F.col("amount_paid")).alias("total_collected"),
        dsum(m.order_basis(scope.f.basis)).alias("total_sales"),
        F.count(F.lit(1)).cast("bigint").alias("number_of_orders"),
        dsum(neg_abs(F.col("amount_total"))).alias("refunds"),
        dsum(F.col("disc")).alias("discounts"),
    )
    g = g.join(scope.cashiers, "user_id", "left").withColumn(
        "cashier_name", F.coalesce(F.col("cashier_name"), F.lit(NO_CASHIER))
    )
    return g.withColumn("average_ticket_size", safe_div(F.col("total_collected"), F.col("number_of_orders"))).withColumnRenamed(
        "user_id", "cashier_id"
    )


def cashier_order() -> list:
    return [F.desc("total_sales"), F.desc("total_collected"), F.asc_nulls_first("cashier_id")]


def cashier_ranking(scope: Scope, limit: int) -> DataFrame:
    """The first ``limit`` cashiers by sales, collected, id (without their payment lists)."""
    return m.ranked(_cashier_groups(scope), cashier_order(), limit)


def cashier_method_lists(scope: Scope) -> DataFrame:
    """cashier_id -> [(payment_method_name, amount)] sorted by amount desc, name asc."""
    per = scope.added_payments.groupBy(*scope.by, "user_id", "payment_method_name").agg(dsum(F.col("amount")).alias("amount"))
    return per.groupBy(*[F.col(c).alias(f"b_{c}") for c in scope.by], F.col("user_id").alias("b_user")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("amount")).alias("k"), F.col("payment_method_name"), F.col("amount")))),
            lambda x: F.struct(x["payment_method_name"].alias("payment_method_name"), x["amount"].alias("amount")),
        ).alias("payment_method_breakdown")
    )


def cashier_performance(scope: Scope, limit: int = 50) -> DataFrame:
    """Cashiers by sales: collected, orders, refunds, discounts, average ticket, payment mix."""
    top = m.ranked(_cashier_groups(scope), cashier_order(), limit, by=scope.by)
    lists = cashier_method_lists(scope)
    out = top.join(lists, [top.cashier_id.eqNullSafe(lists.b_user), *[top[c] == lists[f"b_{c}"] for c in scope.by]], "left")
    empty = F.array().cast("array<struct<payment_method_name:string,amount:double>>")
    return out.select(
        *scope.by,
        F.col("rank").cast("int"),
        "cashier_id",
        "cashier_name",
        "total_collected",
        "total_sales",
        "number_of_orders",
        "refunds",
        "discounts",
        "average_ticket_size",
        F.coalesce(F.col("payment_method_breakdown"), empty).alias("payment_method_breakdown"),
    )


def closing_cashier_rows(scope: Scope, limit: int = 500) -> DataFrame:
    """Cashier table of the closing report: money collected shown as the cashier's sales."""
    top = m.ranked(_cashier_groups(scope), cashier_order(), limit)
    return top.select(
        F.col("rank").cast("int"),
        "cashier_id",
        "cashier_name",
        F.col("total_collected").alias("total_sales"),
        F.col("total_collected").alias("collected_amount"),
        F.col("number_of_orders").alias("orders"),
        "refunds",
        "discounts",
        "average_ticket_size",
    )


def cashier_payment_breakdown(scope: Scope) -> DataFrame:
    """Payment amount per cashier (0 for none) and method name."""
    return (
        scope.payments.withColumn("cashier_id", F.coalesce(F.col("user_id"), F.lit(0).cast("bigint")))
        .groupBy("cashier_id", "payment_method_name")
        .agg(dsum(F.col("amount")).alias("amount"))
    )


def kpi_rates(scope: Scope) -> DataFrame:
    """Sales per hour (÷ 24 whatever the days), mean sales of the top 50 waiters and cashiers."""
    hour = scope.orders.agg((dsum(F.col("amount_total")) / F.lit(24.0)).alias("sales_per_hour"))
    waiter = _waiter_ranked(scope, 50).agg(F.coalesce(F.avg("total_sales"), F.lit(0.0)).alias("sales_per_waiter"))
    cashier = m.ranked(_cashier_groups(scope), cashier_order(), 50).agg(
        F.coalesce(F.avg("total_collected"), F.lit(0.0)).alias("sales_per_cashier")
    )
    return m.with_parts(hour, waiter, cashier)
