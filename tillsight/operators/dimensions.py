"""Look-up tables, the enriched order base, the filter model as tables, and pick-lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.filters import Filters
from tillsight.functions import labels, timeparts
from tillsight.operators.measures import ranked
from tillsight.plans.scope import Scope, add_local_columns
from tillsight.sources.tables import PosTables


def product_dimension(pos: PosTables) -> DataFrame:
    """One row per product with the display and category labels every product report uses."""
    p = pos.raw("product_product")
    c = pos.raw("product_category").select(
        F.col("id").alias("categ_id"), F.coalesce("complete_name", "name").alias("_clabel")
    )
    return p.join(pos.small(c, "product_category"), "categ_id", "left").select(
        F.col("id").alias("product_id"),
        "product_tmpl_id",
        labels.product_label(F.col("name"), F.col("default_code")).alias("product_label"),
        F.col("categ_id").alias("category_id"),
        F.coalesce(F.col("_clabel"), F.lit(labels.NO_CATEGORY)).alias("category_label"),
        "sale_ok",
        "active",
    )


def cashier_dimension(pos: PosTables) -> DataFrame:
    """One row per user: the label cashier reports show (partner name, else login)."""
    u = pos.raw("res_users")
    p = pos.raw("res_partner").select(F.col("id").alias("partner_id"), F.col("name").alias("_pname"))
    return u.join(pos.small(p, "res_partner"), "partner_id", "left").select(
        F.col("id").alias("cashier_id"), "login", F.coalesce("_pname", "login").alias("cashier_label")
    )


def left_lookup(pos: PosTables, df: DataFrame, key: str, dim: DataFrame, table: str) -> DataFrame:
    """Left join ``df`` to a dimension that may be large, keeping null keys out of the shuffle.

    Small dimensions are broadcast.  Otherwise rows whose key is null (most
    orders have no customer) cannot match and skip the join entirely instead
    of all hashing into one shuffle partition.
    """
    if pos.is_small(table):
        return df.join(F.broadcast(dim), key, "left")
    extra = [c for c in dim.columns if c != key]
    unmatched = df.where(F.col(key).isNull()).select("*", *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in extra])
    return df.where(F.col(key).isNotNull()).join(dim, key, "left").unionByName(unmatched)


def order_enriched(pos: PosTables, tz: str) -> DataFrame:
    """Every current order (all states and dates) with local calendar fields and display labels."""
    o = add_local_columns(pos.current_orders(), tz)
    labelled = Scope(pos, Filters(date_from=date.min, date_to=date.max, tz=tz))  # only its dimensions are used
    o = labelled.with_order_labels(o, branch=True, session=True, cashier=True, waiter=True)
    partners = pos.raw("res_partner").select(F.col("id").alias("partner_id"), F.col("name").alias("customer_name"))
    o = left_lookup(pos, o, "partner_id", partners, "res_partner")
    d = F.col("local_date")
    return o.select(
        F.col("id").alias("order_id"),
        F.col("name").alias("order_reference"),
        "state",
        "date_order",
        "local_ts",
        "local_date",
        F.hour("local_ts").cast("int").alias("local_hour"),
        timeparts.iso_weekday(d).alias("iso_weekday"),
        timeparts.iso_week_label(d).alias("iso_week"),
        F.coalesce(F.col("branch_name"), F.lit(labels.NO_BRANCH)).alias("branch_label"),
        F.coalesce(F.col("session_name"), F.lit(labels.NO_SESSION)).alias("session_label"),
        F.coalesce(F.col("cashier_name"), F.lit(labels.NO_CASHIER)).alias("cashier_label"),
        F.coalesce(F.col("waiter_name"), F.lit(labels.NO_WAITER)).alias("waiter_label"),
        F.coalesce(F.col("customer_name"), F.lit("")).alias("customer_name"),
        F.col("amount_total").cast("double").alias("amount_total"),
        F.col("amount_tax").cast("double").alias("amount_tax"),
    )


def filter_orders(scope: Scope) -> DataFrame:
    """Ids of the current orders the filter keeps."""
    return scope.orders.select(F.col("id").alias("order_id"))


def filter_lines(scope: Scope) -> DataFrame:
    """Ids of the lines line-level reports count under the filter."""
    return scope.filtered_lines.select(F.col("id").alias("line_id"), "order_id")


def filter_options(pos: PosTables, companies: tuple[int, ...] = (), max_products: int = 2000) -> DataFrame:
    """Pick-lists for a filter form as (kind, id, name, rank) rows, rank by name within kind."""

    def in_companies(col: str, or_null: bool = False):
        if not companies:
            return F.lit(True)
        cond = F.col(col).isin(list(companies))
        return (cond | F.col(col).isNull()) if or_null else cond

    def kind(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("kind"), F.col("id").cast("bigint").alias("id"), F.col("name").cast("string").alias("name"))

    branches = kind(pos.raw("pos_config").where(in_companies("company_id")), "branch")
    cashiers = kind(
        cashier_dimension(pos).select(F.col("cashier_id").alias("id"), F.col("cashier_label").alias("name")), "cashier"
    )
    waiters = kind(pos.raw("hr_employee").where(F.col("active") & in_companies("company_id")), "waiter")
    categories = kind(
        pos.raw("product_category").select("id", F.coalesce("complete_name", "name").alias("name")), "category"
    )
    products = kind(
        pos.raw("product_product")
        .where(F.col("active") & F.col("sale_ok"))
        .select("id", labels.product_label(F.col("name"), F.col("default_code")).alias("name")),
        "product",
    )
    methods = kind(pos.raw("pos_payment_method").where(in_companies("company_id", or_null=True)), "method")
    order = [F.asc_nulls_last("name"), F.asc("id")]
    # The product catalogue can be large: keep its first rows with a distributed top-k, then number them.
    first_products = ranked(products, order, max_products)
    rows = branches.unionByName(cashiers).unionByName(waiters).unionByName(categories).unionByName(methods)
    w = Window.partitionBy("kind").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).unionByName(first_products)
