"""Product and category rankings over the filtered order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import dsum, safe_div
from tillsight.operators import measures as m
from tillsight.plans.scope import Scope


def _product_sums(scope: Scope, *keys: str) -> DataFrame:
    """What products sold, by ``keys``: from stored days if they can tell, else from the order lines."""
    counted = [] if "product_id" in keys else [F.countDistinct("product_id").alias("product_count")]
    stored = scope.stored_rows("products")
    if stored is not None:
        basis = {"excl": "net_excl", "qty": "quantity_sold"}.get(scope.f.basis, "net_sales")
        names = ("quantity_sold", "gross_sales", "net_sales", "refund_quantity", "refund_amount", "discount_amount")
        moved = F.col("quantity_sold") + 2 * F.col("refund_quantity")
        sums = [*[dsum(F.col(name)).alias(name) for name in names], dsum(F.col(basis)).alias("basis_amount"), dsum(moved).alias("_abs_qty")]
        return stored.groupBy(*scope.by, *keys).agg(*sums, *counted)
    return scope.filtered_lines.groupBy(*scope.by, *keys).agg(
        m.quantity().alias("quantity_sold"),
        m.gross_sales().alias("gross_sales"),
        m.net_sales().alias("net_sales"),
        dsum(m.line_basis(scope.f.basis)).alias("basis_amount"),
        m.refund_quantity().alias("refund_quantity"),
        m.refund_amount().alias("refund_amount"),
        m.discount_sum().alias("discount_amount"),
        dsum(F.abs(F.col("qty"))).alias("_abs_qty"),
        *counted,
    )


def top_products(scope: Scope, limit: int = 20) -> DataFrame:
    """Best-selling products: quantities, gross/net sales, refunds, discounts, unit price.

    Aggregates by product id only (partial aggregation before the shuffle, so
    a product on a tenth of all lines costs nothing extra) and attaches labels
    from the broadcast product dimension afterwards.
    """
    g = _product_sums(scope, "product_id")
    g = g.withColumn("average_unit_price", safe_div(F.col("net_sales"), F.col("_abs_qty"))).drop("_abs_qty")
    g = g.join(scope.products.select("product_id", F.col("product_label").alias("product_name"), F.col("category_label").alias("category_name")), "product_id")
    out = m.ranked(g, [F.desc("basis_amount"), F.desc("quantity_sold"), F.asc_nulls_first("product_id")], limit, by=scope.by)
    return out.select(
        *scope.by,
        F.col("rank").cast("int"),
        "product_id",
        "product_name",
        "category_name",
        "quantity_sold",
        "gross_sales",
        "net_sales",
        "basis_amount",
        "refund_quantity",
        "refund_amount",
        "discount_amount",
        "average_unit_price",
    )


def top_categories(scope: Scope, limit: int = 20) -> DataFrame:
    """Best-selling categories (exact category, no roll-up) plus distinct products sold."""
    g = _product_sums(scope, "category_id")
    cats = scope.pos.raw("product_category").select(
        F.col("id").alias("category_id"), F.coalesce("complete_name", "name").alias("_cname")
    )
    g = g.join(scope.pos.small(cats, "product_category"), "category_id", "left").withColumn(
        "category_name", F.coalesce(F.col("_cname"), F.lit("No Category"))
    )
    out = m.ranked(g, [F.desc("basis_amount"), F.desc("quantity_sold"), F.asc_nulls_first("category_id")], limit, by=scope.by)
    return out.select(
        *scope.by,
        F.col("rank").cast("int"),
        "category_id",
        "category_name",
        "quantity_sold",
        "gross_sales",
        "net_sales",
        "basis_amount",
        "refund_quantity",
        "refund_amount",
        "discount_amount",
        F.col("product_count").cast("bigint"),
    )


def top_products_chart(scope: Scope, bars: int = 12, floor_pct: float = 2.0) -> DataFrame:
    """Bar widths of the best-products chart: first ``bars`` products scaled to the largest, floored."""
    g = scope.filtered_lines.groupBy("product_id").agg(
        dsum(m.line_basis(scope.f.basis)).alias("value"), m.quantity().alias("quantity_sold")
    )
    top = m.ranked(g, [F.desc("value"), F.desc("quantity_sold"), F.asc_nulls_first("product_id")], bars, "pos1")
    out = top.withColumn("m", top.agg(F.greatest(F.lit(0.0), F.max("value"))).scalar()).withColumn(
        "width",
        F.when(F.col("m") > 0, F.greatest(F.col("value") / F.col("m") * F.lit(100.0), F.lit(floor_pct))).otherwise(F.lit(0.0)),
    )
    return out.select((F.col("pos1") - 1).cast("int").alias("position"), "product_id", "value", "width")
