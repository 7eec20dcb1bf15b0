"""Order-level headline figures, trends and peak-time reports.

All of these aggregate the filtered current orders ``O`` (one row per order),
so each is one partial + final hash aggregation over an order-id-partitioned
input; the outputs are a single row or one row per period/hour/weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.filters import BASES
from tillsight.functions import timeparts
from tillsight.functions.money import zero, dsum, neg_abs, safe_div
from tillsight.operators import measures as m
from tillsight.plans.scope import Scope


def _basis_sum(scope: Scope) -> Column:
    """Σ of the order basis over O (for ``qty`` the caller uses the line total instead)."""
    return dsum(m.order_basis(scope.f.basis))


def basis_metric_value(scope: Scope) -> DataFrame:
    """One row, one column ``value``: the headline sales figure for the filter's basis."""
    if scope.f.basis == "qty":
        return scope.filtered_lines.agg(m.quantity().alias("value"))
    return scope.orders.agg(_basis_sum(scope).alias("value"))


def basis_metric(scope: Scope) -> DataFrame:
    """The headline figure under each of the four bases, with label and metric name."""
    o = scope.orders.agg(dsum(F.col("amount_total")).alias("incl"), dsum(F.col("amount_total") - F.col("amount_tax")).alias("excl"))
    both = o.withColumn("qty", scope.filtered_lines.agg(m.quantity()).scalar())
    stack = ", ".join(f"'{b}', '{lbl}', '{name}', {('incl' if b == 'net' else b)}" for b, (lbl, name) in BASES.items())
    return both.selectExpr(f"stack({len(BASES)}, {stack}) AS (basis, basis_label, metric_name, value)")


def kpi_order_totals(scope: Scope) -> DataFrame:
    """Order count, net sales, basis sales, refunds, tax and average order, in one pass over O
    (the ``qty`` basis adds the line quantity as a scalar subquery)."""
    o = scope.orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        dsum(F.col("amount_total")).alias("net_sales"),
        dsum(neg_abs(F.col("amount_total"))).alias("total_refunds"),
        dsum(F.col("amount_tax")).alias("total_tax"),
        *([] if scope.f.basis == "qty" else [_basis_sum(scope).alias("total_sales")]),
    )
    out = o if scope.f.basis != "qty" else o.withColumn("total_sales", basis_metric_value(scope).scalar())
    return out.select(
        F.col("total_orders").cast("bigint"),
        "net_sales",
        "total_sales",
        "total_refunds",
        "total_tax",
        safe_div(F.col("total_sales"), F.col("total_orders")).alias("average_order_value"),
    )


def kpi_line_totals(scope: Scope) -> DataFrame:
    return scope.filtered_lines.agg(
        m.quantity().alias("total_quantity_sold"), m.discount_sum().alias("total_discounts")
    )


def kpi_payment_split(scope: Scope) -> DataFrame:
    t = F.col("method_type")
    a = F.col("amount")
    return scope.summed(
        scope.payments,
        dsum(F.when(t == "cash", a).otherwise(zero())).alias("cash_sales"),
        dsum(F.when(t == "bank", a).otherwise(zero())).alias("bank_card_sales"),
        dsum(F.when(t == "mobile", a).otherwise(zero())).alias("mobile_money_sales"),
    )


def _order_sums(scope: Scope, **keys: Column) -> DataFrame:
    """Orders, sales and tax of O by ``keys``, which use ``local_ts`` and ``local_date``; from stored hours if they can tell."""
    stored = scope.stored_rows("orders")
    if stored is not None:
        kind = {"excl": "excl", "qty": "quantity"}.get(scope.f.basis, "sales")
        sums = {"total_sales": f"total_{kind}", "basis_amount": f"net_{kind}", "net_sales": "net_sales", "tax_amount": "tax"}
        figures = [F.sum("order_count").alias("order_count"), *[dsum(F.col(column)).alias(name) for name, column in sums.items()]]
        return stored.groupBy(*scope.by, *[key.alias(name) for name, key in keys.items()]).agg(*figures)
    return scope.basis_orders.groupBy(*scope.by, *[key.alias(name) for name, key in keys.items()]).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        dsum(F.when(F.col("amount_total") >= 0, m.order_basis(scope.f.basis)).otherwise(zero())).alias("total_sales"),
        _basis_sum(scope).alias("basis_amount"),
        dsum(F.col("amount_total")).alias("net_sales"),
        dsum(F.col("amount_tax")).alias("tax_amount"),
    )


def sales_trend(scope: Scope, grouping: str | None = None) -> DataFrame:
    """Sales per local day, ISO week, month or year, sorted by label."""
    sums = _order_sums(scope, label=timeparts.period_label(F.col("local_date"), grouping or scope.f.grouping))
    return sums.select(*scope.by, "label", "total_sales", "basis_amount", "net_sales", "order_count", "tax_amount").orderBy(*scope.by, "label")


def _time_cells(scope: Scope, *keys: str) -> DataFrame:
    parts = {"hour": F.hour("local_ts").cast("int"), "day_number": timeparts.iso_weekday(F.col("local_date"))}
    sums = _order_sums(scope, **{key: parts[key] for key in keys})
    return sums.select(*scope.by, *keys, "order_count", F.col("basis_amount").alias("sales_amount"), "net_sales")


def peak_hours(scope: Scope, limit: int | None = None) -> DataFrame:
    """Sales per local hour of day (all days folded), ranked by sales, orders, hour."""
    g = _time_cells(scope, "hour").withColumns(
        {
            "label": timeparts.hour_label(F.col("hour")),
            "average_order_value": safe_div(F.col("sales_amount"), F.col("order_count")),
        }
    )
    out = m.ranked(g, [F.desc("sales_amount"), F.desc("order_count"), F.asc("hour")], limit, by=scope.by)
    return out.select(*scope.by, "hour", "label", "order_count", "sales_amount", "net_sales", "average_order_value", F.col("rank").cast("int"))


def peak_days(scope: Scope, limit: int | None = None) -> DataFrame:
    """Sales per ISO weekday of the local date, ranked."""
    g = _time_cells(scope, "day_number").withColumns(
        {
            "label": F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_number")),
            "average_order_value": safe_div(F.col("sales_amount"), F.col("order_count")),
        }
    )
    out = m.ranked(g, [F.desc("sales_amount"), F.desc("order_count"), F.asc("day_number")], limit, by=scope.by)
    return out.select(*scope.by, "day_number", "label", "order_count", "sales_amount", "net_sales", "average_order_value", F.col("rank").cast("int"))


# English weekday names, Monday first (ISO order).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def peak_heatmap(scope: Scope) -> DataFrame:
    """Orders and sales per (weekday, hour) cell; empty cells have no row."""
    g = _time_cells(scope, "day_number", "hour")
    abbr = F.element_at(F.array(*[F.lit(d[:3]) for d in WEEKDAYS]), F.col("day_number"))
    return g.select(
        *scope.by,
        "day_number",
        "hour",
        "order_count",
        "sales_amount",
        abbr.alias("day_label"),
        F.concat(abbr, F.lit(" "), timeparts.hour_label(F.col("hour"))).alias("label"),
    )


def heatmap_intensity(scope: Scope, base: float = 0.15) -> DataFrame:
    """Shade of each cell: base + (1 - base) x sales / busiest cell; base everywhere when nothing sold."""
    cells = peak_heatmap(scope).select("day_number", "hour", "sales_amount")
    busiest = cells.agg(F.greatest(F.lit(0.0), F.max("sales_amount"))).scalar()
    return cells.withColumn("m", busiest).select(
        "day_number",
        "hour",
        "sales_amount",
        F.when(F.col("m") > 0, F.lit(base) + F.lit(1.0 - base) * F.col("sales_amount") / F.col("m"))
        .otherwise(F.lit(base))
        .alias("intensity"),
    )


def takeaway_test(scope: Scope) -> tuple[Column, str] | None:
    """Whether an order was taken away, and what tells so; ``None`` when the order table can't tell.

    The ``takeaway`` flag decides when the table has it (null counts on neither
    side); without it a missing table number means takeaway.
    """
    if scope.pos.has_column("pos_order", "takeaway"):
        return F.col("takeaway"), "takeaway"
    if scope.pos.has_column("pos_order", "table_id"):
        return F.col("table_id").isNull(), "table_id_inference"
    return None


def dine_takeaway(scope: Scope) -> DataFrame:
    """Dine-in vs takeaway sales, or zeros marked unavailable when orders don't tell them apart."""
    basis = m.order_basis(scope.f.basis)
    o = scope.basis_orders
    test = takeaway_test(scope)
    if test is None:
        return o.sparkSession.createDataFrame(
            [(0.0, 0.0, 0, False, "unavailable")],
            "takeaway_sales double, dine_in_sales double, order_count bigint, available boolean, source string",
        )
    takeaway, source = test
    return scope.summed(
        o,
        dsum(F.when(takeaway, basis).otherwise(zero())).alias("takeaway_sales"),
        dsum(F.when(~takeaway, basis).otherwise(zero())).alias("dine_in_sales"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    ).select("*", F.lit(True).alias("available"), F.lit(source).alias("source"))


def refund_discount_summary(scope: Scope) -> DataFrame:
    """Refunded amount, orders and quantity; discount amount and discounted orders (over ``L``)."""
    if scope.sold_orders is not None:
        return scope.summed(
            scope.sold_orders,
            dsum(F.col("refunds")).alias("total_refund_amount"),
            F.count_if(F.col("refunded") | (F.col("amount_total") < 0)).alias("refund_order_count"),
            dsum(F.col("refund_quantity")).alias("refund_quantity"),
            dsum(F.col("discounts")).alias("discount_amount"),
            F.count_if("discounted").alias("discounted_order_count"),
        )
    ln = scope.filtered_lines
    psi = F.col("price_subtotal_incl")
    refund_order = F.when((psi < 0) | (F.col("amount_total") < 0), F.col("order_id"))
    disc_order = F.when(F.col("discount") > 0, F.col("order_id"))
    return scope.summed(
        ln,
        m.refund_amount().alias("total_refund_amount"),
        F.countDistinct(refund_order).cast("bigint").alias("refund_order_count"),
        m.refund_quantity().alias("refund_quantity"),
        m.discount_sum().alias("discount_amount"),
        F.countDistinct(disc_order).cast("bigint").alias("discounted_order_count"),
    )


def lead_sentence(branch: Column, sales: Column, branches: Column) -> Column:
    """'<branch> leads with <sales> sales across <k> branch(es)'."""
    # Two decimals, one trailing zero dropped: 1234.50 -> 1234.5, 1200.00 -> 1200.0.
    amount = F.regexp_replace(F.round(sales, 2).cast("decimal(38,2)").cast("string"), "0$", "")
    text = F.format_string("%s leads with %s sales across %d branch(es)", branch, amount, branches)
    return F.when(branches == 0, F.lit("No branch sales in selected period")).otherwise(text)


def branch_lead_summary(scope: Scope) -> DataFrame:
    """One sentence on the branch with the highest sales."""
    per_branch = (
        scope.orders.join(scope.branches, "config_id")
        .groupBy("config_id", "branch_name")
        .agg(F.coalesce(F.sum(F.when(F.col("amount_total") >= 0, F.col("amount_total")).otherwise(zero())), zero()).alias("total_sales"))
    )
    top = per_branch.agg(
        F.max_by(F.struct("branch_name", "total_sales"), F.struct(F.col("total_sales"), -F.col("config_id"))).alias("top"),
        F.count(F.lit(1)).alias("k"),
    )
    return top.select(lead_sentence(F.col("top.branch_name"), F.col("top.total_sales"), F.col("k")).alias("summary"))


def sales_trend_chart_points(scope: Scope, grouping: str | None = None, width: float = 300.0) -> DataFrame:
    """Points of the trend line: x spread evenly by position, y scaled to the largest period.

    The number of periods is bounded by the calendar (days in the range),
    so numbering them in one ordered window is cheap.
    """
    t = sales_trend(scope, grouping).select("label", F.col("total_sales").alias("value"))
    pts = t.withColumns(
        {
            "position": (F.row_number().over(Window.orderBy("label")) - 1).cast("int"),
            "n": t.agg(F.count(F.lit(1))).scalar(),
            "m": t.agg(F.greatest(F.lit(1.0), F.max("value"))).scalar(),
        }
    )
    return pts.select(
        "position",
        "label",
        "value",
        F.when(F.col("n") > 1, F.col("position") * F.lit(width) / (F.col("n") - 1)).otherwise(F.lit(0.0)).alias("x"),
        (F.lit(90.0) - F.col("value") / F.col("m") * F.lit(80.0)).alias("y"),
    )
