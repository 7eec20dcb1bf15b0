"""The dashboard's KPI record: every headline value in one row, and its long form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import timeparts
from tillsight.functions.labels import NO_CASHIER, NO_CATEGORY, NO_WAITER, category_label
from tillsight.functions.money import neg_abs, plain_number, safe_div, zero
from tillsight.operators import orders
from tillsight.operators.measures import line_basis, line_discount, order_basis, with_parts
from tillsight.plans.scope import Scope

# KPI keys in card order; the long form titles them from these names.
KPI_KEYS = (
    "basis_label",
    "basis_metric_name",
    "basis_metric",
    "total_sales",
    "net_sales",
    "total_orders",
    "average_order_value",
    "total_quantity_sold",
    "total_discounts",
    "total_refunds",
    "total_tax",
    "cash_sales",
    "bank_card_sales",
    "mobile_money_sales",
    "best_selling_product",
    "best_selling_category",
    "top_waiter",
    "top_cashier",
    "peak_sales_hour",
    "peak_sales_day",
    "dine_takeaway_available",
    "dine_in_sales",
    "takeaway_sales",
    "branch_sales_comparison_summary",
    "sales_per_hour",
    "sales_per_waiter",
    "sales_per_cashier",
)


#: Staff whose mean sales the rate cards show.
RATED_STAFF = 50


def _grouped_once(scope: Scope, rows: DataFrame, keys: list[str], *sums: Column) -> DataFrame:
    """``sums`` per value of each key on its own, in one pass over ``rows``; ``kind`` names a row's key."""
    kind = F.coalesce(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]).alias("kind")
    return rows.groupingSets([[*map(F.col, scope.by), F.col(k)] for k in keys], *scope.by, *keys).agg(kind, *sums)


def _best(kind: str, value: Column, *order: Column) -> Column:
    """``value`` of the row of this kind that is greatest by ``order``; of equals, the smallest key, a missing one before all."""
    place = F.struct(*order, F.col(kind).isNull(), -F.col(kind))
    return F.max_by(value, F.when(F.col("kind") == kind, place))


def _over(kind: str, value: str) -> Column:
    """Exact sum of ``value`` over the rows of one kind."""
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(value))), zero())


def _mean_of_leaders(kind: str, value: str) -> Column:
    return F.coalesce(F.avg(F.when((F.col("kind") == kind) & (F.col("place") <= RATED_STAFF), F.col(value).cast("double"))), F.lit(0.0))


def order_figures(scope: Scope) -> DataFrame:
    """One row with the KPI values that come from orders, summed once by branch, cashier, weekday and hour."""
    total, basis = F.col("amount_total"), order_basis(scope.f.basis)
    takeaway = (orders.takeaway_test(scope) or (F.lit(None).cast("boolean"), ""))[0]
    o = scope.basis_orders.withColumns({"hour": F.hour("local_ts"), "weekday": timeparts.iso_weekday(F.col("local_date"))})
    g = _grouped_once(
        scope, o, ["config_id", "user_id", "weekday", "hour"],
        F.count(F.lit(1)).alias("orders"), F.sum(basis).alias("sales"), F.sum(total).alias("net"), F.sum("amount_tax").alias("tax"),
        F.sum("amount_paid").alias("paid"), F.sum(neg_abs(total)).alias("refunds"),
        F.sum(F.when(total >= 0, total).otherwise(zero())).alias("gross"),
        F.sum(F.when(takeaway, basis)).alias("takeaway"), F.sum(F.when(~takeaway, basis)).alias("dine_in"),
    )
    g = g.join(scope.branches, "config_id", "left").join(scope.cashiers, "user_id", "left")
    # One row per branch, cashier, weekday and hour is left here.
    leaders = Window.partitionBy(*scope.by, "kind").orderBy(F.desc("sales"), F.desc("paid"), F.asc_nulls_first("user_id"))
    g = g.withColumn("place", F.row_number().over(leaders))
    known = F.col("branch_name").isNotNull()
    days = F.array(*[F.lit(day) for day in orders.WEEKDAYS])
    return scope.summed(
        g,
        _over("hour", "orders").cast("bigint").alias("total_orders"),
        *[_over("hour", c).cast("double").alias(name) for c, name in (
            ("sales", "order_sales"), ("net", "net_sales"), ("refunds", "total_refunds"), ("tax", "total_tax"),
            ("dine_in", "dine_in_sales"), ("takeaway", "takeaway_sales"),
        )],
        (_over("hour", "net").cast("double") / 24.0).alias("sales_per_hour"),
        F.coalesce(_best("hour", timeparts.hour_label(F.col("hour")), F.col("sales"), F.col("orders")), F.lit("No data")).alias("peak_sales_hour"),
        F.coalesce(_best("weekday", F.element_at(days, F.col("weekday")), F.col("sales"), F.col("orders")), F.lit("No data")).alias("peak_sales_day"),
        F.coalesce(_best("user_id", F.coalesce("cashier_name", F.lit(NO_CASHIER)), F.col("sales"), F.col("paid")), F.lit("No cashier")).alias("top_cashier"),
        _mean_of_leaders("user_id", "paid").alias("sales_per_cashier"),
        orders.lead_sentence(
            _best("config_id", F.col("branch_name"), known, F.col("gross")), _best("config_id", F.col("gross"), known, F.col("gross")),
            F.count_if((F.col("kind") == "config_id") & known),
        ).alias("branch_sales_comparison_summary"),
    )


def line_figures(scope: Scope) -> DataFrame:
    """One row with the KPI values that come from order lines, summed once by product, category and waiter."""
    if scope.sums:
        basis = {"excl": "net_excl", "qty": "quantity_sold"}.get(scope.f.basis, "net_sales")
        sums = lambda *columns: [F.sum(column).alias(name) for name, column in zip(("quantity", "sales", "discounts"), columns)]
        g = _grouped_once(scope, scope.stored_rows("products"), ["product_id", "category_id"], *sums("quantity_sold", basis, "discount_amount"))
        staff = _grouped_once(scope, scope.sold_orders, ["employee_id"], *sums("quantity_sold", "basis_net", "discounts"))
        g = g.unionByName(staff, allowMissingColumns=True)
    else:
        g = _grouped_once(
            scope, scope.filtered_lines, ["product_id", "category_id", "employee_id"],
            F.sum("qty").alias("quantity"), F.sum(line_basis(scope.f.basis)).alias("sales"), F.sum(line_discount()).alias("discounts"),
        )
    categories = scope.pos.raw("product_category").select(F.col("id").alias("category_id"), category_label(F.col("complete_name"), F.col("name")).alias("category"))
    g = g.join(scope.products.select("product_id", "product_label"), "product_id", "left")
    g = g.join(scope.pos.small(categories, "product_category"), "category_id", "left").join(scope.waiters, "employee_id", "left")
    # Only waiters are ranked together; every product and category is a partition of its own.
    leaders = Window.partitionBy(*scope.by, "kind", "product_id", "category_id").orderBy(F.desc("sales"), F.asc_nulls_first("employee_id"))
    g = g.withColumn("place", F.row_number().over(leaders))
    return scope.summed(
        g,
        _over("product_id", "quantity").cast("double").alias("total_quantity_sold"),
        _over("product_id", "discounts").cast("double").alias("total_discounts"),
        F.coalesce(_best("product_id", F.col("product_label"), F.col("sales"), F.col("quantity")), F.lit("No sales")).alias("best_selling_product"),
        F.coalesce(_best("category_id", F.coalesce("category", F.lit(NO_CATEGORY)), F.col("sales"), F.col("quantity")), F.lit("No sales")).alias("best_selling_category"),
        F.coalesce(_best("employee_id", F.coalesce("waiter_name", F.lit(NO_WAITER)), F.col("sales")), F.lit("No waiter")).alias("top_waiter"),
        _mean_of_leaders("employee_id", "sales").alias("sales_per_waiter"),
    )


def kpi_bundle(scope: Scope, *, waiters: bool = True, cashiers: bool = True) -> DataFrame:
    """All 27 dashboard KPI values as one row (one for each branch of such a scope), from one pass each over orders, lines and payments.

    Without ``waiters`` or ``cashiers`` their values read as if there were none.
    """
    row = with_parts(order_figures(scope), line_figures(scope), orders.kpi_payment_split(scope), by=scope.by)
    sales = F.col("total_quantity_sold" if scope.f.basis == "qty" else "order_sales")
    # A branch may have orders without lines.
    row = row.fillna({"best_selling_product": "No sales", "best_selling_category": "No sales", "top_waiter": "No waiter"})
    return row.withColumns(
        {
            "basis_label": F.lit(scope.f.basis_label),
            "basis_metric_name": F.lit(scope.f.basis_metric_name),
            "basis_metric": sales,
            "total_sales": sales,
            "average_order_value": safe_div(sales, F.col("total_orders")),
            "dine_takeaway_available": F.lit(orders.takeaway_test(scope) is not None),
            **({} if waiters else {"top_waiter": F.lit("No waiter"), "sales_per_waiter": F.lit(0.0)}),
            **({} if cashiers else {"top_cashier": F.lit("No cashier"), "sales_per_cashier": F.lit(0.0)}),
        }
    ).select(*scope.by, *KPI_KEYS)


def kpi_long(scope: Scope) -> DataFrame:
    """The KPI record as (kpi, value) text rows titled from the key names ('total_tax' -> 'Total Tax')."""
    b = kpi_bundle(scope)
    text = b.select(*[plain_number(F.col(k)).alias(k) if kind == "double" else F.col(k).cast("string").alias(k) for k, kind in b.dtypes])
    pairs = ", ".join(f"'{k}', {k}" for k in KPI_KEYS)
    long = text.selectExpr(f"stack({len(KPI_KEYS)}, {pairs}) AS (key, value)")
    return long.select(F.initcap(F.translate(F.col("key"), "_", " ")).alias("kpi"), "value")


# Dashboard KPI cards in display order: (key, label, kind).  "currency" shows two decimals,
# "number" up to two, "text" as is.
KPI_CARDS = (
    ("total_sales", "Total Sales", "currency"),
    ("net_sales", "Net Sales", "currency"),
    ("total_orders", "Total Orders", "number"),
    ("average_order_value", "Average Order Value", "currency"),
    ("total_quantity_sold", "Total Quantity Sold", "number"),
    ("total_discounts", "Total Discounts", "currency"),
    ("total_refunds", "Total Refunds", "currency"),
    ("total_tax", "Total Tax", "currency"),
    ("cash_sales", "Cash Sales", "currency"),
    ("bank_card_sales", "Bank/Card Sales", "currency"),
    ("mobile_money_sales", "Mobile Money Sales", "currency"),
    ("best_selling_product", "Best Selling Product", "text"),
    ("best_selling_category", "Best Selling Category", "text"),
    ("top_waiter", "Top Waiter", "text"),
    ("top_cashier", "Top Cashier", "text"),
    ("peak_sales_hour", "Peak Sales Hour", "text"),
    ("peak_sales_day", "Peak Sales Day", "text"),
    ("dine_in_sales", "Dine-in Sales", "currency"),
    ("takeaway_sales", "Takeaway Sales", "currency"),
    ("branch_sales_comparison_summary", "Branch Sales Comparison", "text"),
    ("sales_per_hour", "Sales Per Hour", "currency"),
    ("sales_per_waiter", "Sales Per Waiter", "currency"),
    ("sales_per_cashier", "Sales Per Cashier", "currency"),
)


def display_value(value, kind: str):
    """Card text: currency '1,234.50'; number up to two decimals '1,234.5'; empty text '—', empty number '0'."""
    if kind == "text":
        return F.coalesce(value.cast("string"), F.lit("—"))
    v = F.coalesce(value.cast("double"), F.lit(0.0))
    two = F.format_number(v, 2)
    if kind == "currency":
        return two
    return F.regexp_replace(F.regexp_replace(two, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def kpi_cards(scope: Scope, *, waiter_cards: bool = True, cashier_cards: bool = True) -> DataFrame:
    """The KPI cards the dashboard shows, with display text; cards switched off by settings are left out,
    and the dine-in/takeaway cards only show when the order table can tell them apart."""
    b = kpi_bundle(scope)
    hidden = set()
    if not waiter_cards:
        hidden |= {"top_waiter", "sales_per_waiter"}
    if not cashier_cards:
        hidden |= {"top_cashier", "sales_per_cashier"}
    cards = [c for c in KPI_CARDS if c[0] not in hidden]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(k).alias("key"),
                F.lit(label).alias("label"),
                F.lit(kind).alias("kind"),
                display_value(F.col(k), kind).alias("value"),
            )
            for i, (k, label, kind) in enumerate(cards)
        ]
    )
    out = b.select(F.col("dine_takeaway_available"), F.explode(rows).alias("c")).select("dine_takeaway_available", "c.*")
    return out.where(F.col("dine_takeaway_available") | ~F.col("key").isin("dine_in_sales", "takeaway_sales")).drop(
        "dine_takeaway_available"
    )
