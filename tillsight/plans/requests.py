"""Saved filter requests as a table: the filter form's loose values made typed, row by row.

A request table holds what filter forms sent: id lists as JSON text or a
single id, singular or plural keys, a zone that may be unknown, states that
may be invalid.  ``normalize_requests`` turns every row into the same clean
shape ``Filters.build`` produces for one request, with column expressions
only, so any number of saved requests is normalised in parallel.
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.filters import DEFAULT_TZ, VALID_STATES
from tillsight.functions.money import neg_abs, safe_div, zero
from tillsight.operators.measures import line_discount
from tillsight.plans.scope import Scope

ID_LISTS = {
    "branches": ("pos_config_ids", "pos_config_id"),
    "cashiers": ("cashier_ids", "cashier_id"),
    "waiters": ("waiter_ids", "waiter_id"),
    "categories": ("product_category_ids", "product_category_id"),
    "products": ("product_ids", "product_id"),
    "methods": ("payment_method_ids", "payment_method_id"),
}


def _id_list(df: DataFrame, plural: str, singular: str) -> Column:
    """JSON list text, a bare id, or a single-id column -> array<bigint> without nulls and zeros."""
    parts = []
    if plural in df.columns:
        text = F.trim(F.col(plural).cast("string"))
        parsed = F.when(text.startswith("["), F.from_json(text, "array<bigint>")).otherwise(
            F.array(F.try_to_number(text, F.lit("9999999999999999999")).cast("bigint"))
        )
        parts.append(F.when(F.col(plural).isNotNull(), parsed))
    if singular in df.columns:
        parts.append(F.when(F.col(singular).isNotNull(), F.array(F.col(singular).cast("bigint"))))
    ids = F.coalesce(*parts, F.array().cast("array<bigint>")) if parts else F.array().cast("array<bigint>")
    return F.filter(ids, lambda x: x.isNotNull() & (x != 0))


def normalize_requests(df: DataFrame) -> DataFrame:
    """Typed filter columns for each saved request (``request_id`` and other columns are kept)."""
    zones = [z for z in sorted(available_timezones())]
    tz = F.col("timezone") if "timezone" in df.columns else F.lit(None).cast("string")
    states = (
        F.from_json(F.col("order_state"), "array<string>") if "order_state" in df.columns else F.array().cast("array<string>")
    )
    kept = F.filter(F.coalesce(states, F.array().cast("array<string>")), lambda s: s.isin(list(VALID_STATES)))
    out = df.select(
        "*",
        F.when(tz.isin(zones), tz).otherwise(F.lit(DEFAULT_TZ)).alias("tz"),
        F.when(F.size(kept) > 0, kept).otherwise(F.array(*[F.lit(s) for s in VALID_STATES])).alias("states"),
        *[_id_list(df, plural, singular).alias(name) for name, (plural, singular) in ID_LISTS.items()],
        F.coalesce(F.col("report_basis") if "report_basis" in df.columns else F.lit(None), F.lit("incl")).alias("basis"),
        F.coalesce(F.col("group_by") if "group_by" in df.columns else F.lit(None), F.lit("day")).alias("grouping"),
    )
    return out


#: What a saved request can be limited to: its column in the choices, and the order's, line's or payment's id.
CHOICES = {
    "pos_config_id": "config_id", "cashier_id": "user_id", "waiter_id": "employee_id",
    "product_id": "product_id", "product_category_id": "category_id", "payment_method_id": "payment_method_id",
}
STAFF_CHOICES = ("pos_config_id", "cashier_id", "waiter_id")
_SUM = "decimal(38,9)"


def _allowed(choice: str, value: Column) -> Column:
    """Is ``value`` in the request's list?  An empty list allows all."""
    return (F.size(choice) == 0) | F.coalesce(F.array_contains(choice, value), F.lit(False))


def saved_request_kpis(scope: Scope) -> DataFrame:
    """Headline figures of all saved requests, each with its own dates, lists, state and basis, from one pass over the facts.

    Most requests choose by branch and staff: they meet sums per date, branch and staff instead of orders.  Only those
    that also choose products, categories or payment methods meet the orders themselves, each with its lines and
    methods as lists.
    """
    pos = scope.pos
    chosen = pos.raw("pos_report_request_choice").groupBy(F.col("request_id").alias("id")).agg(*[F.collect_set(c).alias(c) for c in CHOICES])
    requests = pos.raw("pos_report_request").drop("name").join(chosen, "id", "left")
    requests = requests.withColumns({c: F.coalesce(c, F.array().cast("array<bigint>")) for c in CHOICES}).withColumnsRenamed({"id": "request_id", "company_id": "of_company"})
    by_items = F.size("product_id") + F.size("product_category_id") + F.size("payment_method_id") > 0
    fits = (F.col("company_id") == F.col("of_company")) & F.col("local_date").between(F.col("date_start"), F.col("date_end"))
    fits &= ~F.col("order_state").isin(*VALID_STATES) | (F.col("state") == F.col("order_state"))
    for choice in STAFF_CHOICES:
        fits &= _allowed(choice, F.col(CHOICES[choice]))

    # Lines with unknown products let an order pass a product list, but are not summed.
    lines = scope.all_lines.join(scope.products.select("product_id", "category_id", F.lit(True).alias("known")), "product_id", "left")
    line = F.struct(F.col("product_id").alias("product"), F.col("category_id").alias("category"), "known", F.col("qty").cast(_SUM).alias("quantity"), line_discount().cast(_SUM).alias("discount"))
    per_order = lines.groupBy("order_id").agg(F.collect_list(line).alias("lines"))
    methods = scope.all_payments.groupBy("order_id").agg(F.collect_set("payment_method_id").alias("methods"))
    keys = ("company_id", "local_date", "state", "config_id", "user_id", "employee_id")
    orders = scope.orders.select(F.col("id").alias("order_id"), *keys, "amount_total", "amount_tax").join(per_order, "order_id", "left").join(methods, "order_id", "left")

    def summed(field: str, keep) -> Column:
        kept = F.filter(F.coalesce("lines", F.array()), lambda x: x["known"] & keep(x))
        return F.aggregate(kept, F.lit(0).cast(_SUM), lambda total, x: (total + x[field]).cast(_SUM))

    def figures(keep) -> dict[str, Column]:
        total = F.col("amount_total")
        return {"orders": F.lit(1), "net": total, "tax": F.col("amount_tax"), "refunds": neg_abs(total), "quantity": summed("quantity", keep), "discounts": summed("discount", keep)}

    names = list(figures(lambda x: F.lit(True)))
    sums = [F.sum(name).alias(name) for name in names]
    cells = orders.select(*keys, *[value.alias(name) for name, value in figures(lambda x: F.lit(True)).items()]).groupBy(*keys).agg(*sums)
    plain = cells.join(pos.small(requests.where(~by_items), "pos_report_request"), fits).groupBy("request_id").agg(*sums)

    has_line = F.exists(F.coalesce("lines", F.array()), lambda x: F.array_contains("product_id", x["product"]))
    has_category = F.exists(F.coalesce("lines", F.array()), lambda x: F.coalesce(F.array_contains("product_category_id", x["category"]), F.lit(False)))
    has_method = F.coalesce(F.arrays_overlap("payment_method_id", "methods"), F.lit(False))
    holds = ((F.size("product_id") == 0) | has_line) & ((F.size("product_category_id") == 0) | has_category) & ((F.size("payment_method_id") == 0) | has_method)
    own = figures(lambda x: _allowed("product_id", x["product"]) & _allowed("product_category_id", x["category"]))
    picked = orders.join(pos.small(requests.where(by_items), "pos_report_request"), fits).where(holds)
    picked = picked.select("request_id", *[value.alias(name) for name, value in own.items()]).groupBy("request_id").agg(*sums)

    found = requests.select("request_id", "report_basis").join(plain.unionByName(picked), "request_id", "left")
    found = found.withColumns({name: F.coalesce(name, zero()) for name in names})
    net, before_tax, quantity = (value.cast("double") for value in (F.col("net"), F.col("net") - F.col("tax"), F.col("quantity")))
    basis = F.when(F.col("report_basis") == "excl", before_tax).when(F.col("report_basis") == "qty", quantity).otherwise(net)
    return found.select(
        "request_id", basis.alias("total_sales"), F.col("net").cast("double").alias("net_sales"), F.col("orders").cast("bigint").alias("total_orders"),
        safe_div(basis, F.col("orders")).alias("average_order_value"), F.col("quantity").cast("double").alias("total_quantity_sold"),
        F.col("discounts").cast("double").alias("total_discounts"), F.col("refunds").cast("double").alias("total_refunds"), F.col("tax").cast("double").alias("total_tax"),
    )
