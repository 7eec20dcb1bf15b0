"""The grouped sales report: one row per period or entity, top 500 by sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import zero, dsum, safe_div
from tillsight.operators import measures as m
from tillsight.operators.groupings import GROUPINGS, group_rows
from tillsight.operators.payments import grouped_payment_method
from tillsight.plans.scope import Scope

GROUPED_COLUMNS = (
    "rank",
    "group_label",
    "group_id",
    "total_sales",
    "net_sales",
    "order_count",
    "quantity_sold",
    "tax",
    "refunds",
    "discounts",
    "average_order_value",
)


def grouped_report(scope: Scope, grouping: str | None = None, limit: int = 500) -> DataFrame:
    """Sales, net sales, orders, quantity, tax, refunds, discounts and average order per group.

    ``tax`` is the mean of the order tax over the group's lines (each line
    carries its whole order's tax), not an allocation.  ``payment_method``
    groups payments instead of lines.  Unknown groupings read as ``day``.
    """
    kind = grouping or scope.f.grouping
    if kind == "payment_method":
        return grouped_payment_method(scope)
    if kind not in GROUPINGS:
        kind = "day"
    g = _stored_groups(scope, kind)
    if g is None and scope.sold_orders is not None and kind not in ("product", "category"):
        names = {"total_sales": "basis_gross", "net_sales": "net_sales", "quantity_sold": "quantity_sold", "refunds": "refunds", "discounts": "discounts"}
        tax = safe_div(F.sum(F.col("amount_tax") * F.col("line_count")), F.sum("line_count")).alias("tax")
        g = group_rows(scope, scope.sold_orders, kind, [*[dsum(F.col(c)).alias(name) for name, c in names.items()], F.count(F.lit(1)).alias("order_count"), tax])
    if g is None:
        basis = m.line_basis(scope.f.basis)
        g = group_rows(
            scope,
            scope.filtered_lines,
            kind,
            [
                dsum(F.when(F.col("qty") >= 0, basis).otherwise(zero())).alias("total_sales"),
                m.net_sales().alias("net_sales"),
                F.countDistinct("order_id").cast("bigint").alias("order_count"),
                m.quantity().alias("quantity_sold"),
                safe_div(F.sum("amount_tax"), F.count(F.lit(1))).alias("tax"),
                m.refund_amount().alias("refunds"),
                m.discount_sum().alias("discounts"),
            ],
        )
    g = g.withColumn("average_order_value", safe_div(F.col("total_sales"), F.col("order_count")))
    out = m.ranked(g, [F.desc("total_sales"), F.asc("group_label"), F.asc_nulls_first("group_id")], limit, by=scope.by)
    return out.select(*scope.by, F.col("rank").cast("int"), *GROUPED_COLUMNS[1:])


def _stored_groups(scope: Scope, kind: str) -> DataFrame | None:
    """The groups' sums from stored hours, or None if these can't tell.

    An order has one hour, branch, session, cashier and waiter, so its hours' order counts add up; it can have many products.
    """
    stored = None if kind in ("product", "category") else scope.stored_rows("lines")
    if stored is None:
        return None
    gross = {"excl": "gross_excl", "qty": "gross_quantity"}.get(scope.f.basis, "gross_sales")
    sums = {"total_sales": gross, **{name: name for name in ("net_sales", "quantity_sold", "refunds", "discounts")}}
    figures = [dsum(F.col(column)).alias(name) for name, column in sums.items()]
    tax = safe_div(F.sum("order_tax"), F.sum("line_count")).alias("tax")
    return group_rows(scope, stored, kind, [*figures, F.sum("order_count").alias("order_count"), tax])
