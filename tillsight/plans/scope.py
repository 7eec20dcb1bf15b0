"""The three filtered fact sets every report starts from.

``Scope(pos, filters)`` exposes

* ``orders``   current orders passing the filter model, with local calendar
  columns (``O``);
* ``lines``    their order lines, one row per line id, with a known product,
  carrying the order's keys and product labels (``L``);
* ``payments`` their payments, one row per payment id, with a known method,
  carrying the order's keys and the method's name and type (``P``).

Layout: the order filter runs after the latest-version step (a later version
may change the state).  Lines and payments are joined to the filtered orders
on the order id first and de-duplicated by ``(order id, row id)`` after; the
de-duplication then reuses the join's hash partitioning on the order id
instead of shuffling a second time, and so does every ``count(distinct
order_id)`` further down.  Only fixed-width columns travel through those
steps; names are attached from broadcast dimensions at the end.

A local-date predicate cannot be inverted by the optimizer, so the builder
adds a widened UTC bound on ``date_order`` next to it; on a table laid out
by sale date this lets the scan skip files and row groups.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.filters import Filters
from tillsight.functions import labels, timeparts
from tillsight.functions.money import discount_amount, neg_abs, zero
from tillsight.plans.stored import StoredSums
from tillsight.sources.tables import PosTables

#: Up to this length of a period, finding its order ids first costs less than comparing all versions.
SHORT_PERIOD = timedelta(days=92)
LINE_COLUMNS = ("id", "order_id", "product_id", "qty", "price_unit", "discount", "price_subtotal", "price_subtotal_incl")
PAYMENT_COLUMNS = ("id", "pos_order_id", "payment_method_id", "amount")
# Order columns carried onto lines and payments.
ORDER_KEYS = (
    "config_id",
    "session_id",
    "user_id",
    "employee_id",
    "company_id",
    "local_ts",
    "local_date",
    "amount_total",
    "amount_tax",
)


def utc_bounds(f: Filters) -> tuple[datetime, datetime]:
    """A UTC window surely containing every instant of the local date range (any zone)."""
    lo = datetime.combine(f.date_from, time.min) - timedelta(days=1)
    hi = datetime.combine(f.date_to, time.min) + timedelta(days=2)
    return lo, hi


def add_local_columns(orders: DataFrame, tz: str) -> DataFrame:
    lts = timeparts.local_ts(F.col("date_order"), tz)
    return orders.withColumns(
        {
            "local_ts": lts,
            "local_date": F.to_date(lts),
        }
    )


def order_predicate(f: Filters) -> Column:
    """Row-level part of the filter model on a current order (local columns present)."""
    lo, hi = utc_bounds(f)
    cond = (
        (F.col("date_order") >= F.lit(lo))
        & (F.col("date_order") < F.lit(hi))
        & F.col("local_date").between(F.lit(f.date_from), F.lit(f.date_to))
    )
    if f.states:
        cond &= F.col("state").isin(list(f.states))
    if f.companies:
        cond &= F.col("company_id").isin(list(f.companies))
    if f.branches:
        cond &= F.col("config_id").isin(list(f.branches))
    if f.cashiers:
        cond &= F.col("user_id").isin(list(f.cashiers))
    if f.waiters:
        cond &= F.col("employee_id").isin(list(f.waiters))
    return cond


class Scope:
    def __init__(self, pos: PosTables, filters: Filters, stored: StoredSums | None = None):
        self.pos = pos
        self.f = filters
        # Daily tables that reports add up where they can answer the filter.
        self.stored = stored
        # Whether the fact sets are read from tables that hold only the filtered orders.
        self.written = False
        # What a written scope's facts add up to, for reports that share it (``with_sums``).
        self.sums: dict[str, DataFrame] = {}
        # Columns whose every value gets reports of its own (``for_each_branch``).
        self.by: tuple[str, ...] = ()

    # -- dimensions ----------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        """product_id, product_label, category_id, category_label (+ name-only label)."""
        p = self.pos.raw("product_product")
        c = self.pos.raw("product_category")
        dim = p.join(
            self.pos.small(c.select(F.col("id").alias("categ_id"), F.col("complete_name").alias("c_complete"), F.col("name").alias("c_name")), "product_category"),
            "categ_id",
            "left",
        ).select(
            F.col("id").alias("product_id"),
            labels.product_label(F.col("name"), F.col("default_code")).alias("product_label"),
            labels.product_label(F.col("name"), None).alias("product_name_only"),
            F.col("categ_id").alias("category_id"),
            labels.category_label(F.col("c_complete"), F.col("c_name")).alias("category_label"),
        )
        return self.pos.small(dim, "product_product")

    @cached_property
    def branches(self) -> DataFrame:
        b = self.pos.raw("pos_config").select(F.col("id").alias("config_id"), F.col("name").alias("branch_name"))
        return self.pos.small(b, "pos_config")

    @cached_property
    def sessions(self) -> DataFrame:
        s = self.pos.raw("pos_session").select(
            F.col("id").alias("session_id"),
            F.col("name").alias("session_name"),
            "start_at",
            "stop_at",
            "cash_register_balance_start",
            *(["cash_register_balance_end_real"] if self.pos.has_column("pos_session", "cash_register_balance_end_real") else []),
        )
        return self.pos.small(s, "pos_session")

    @cached_property
    def cashiers(self) -> DataFrame:
        """user_id -> cashier_name (partner name, else login); users without a row stay unmatched."""
        u = self.pos.raw("res_users")
        p = self.pos.raw("res_partner").select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
        dim = u.join(self.pos.small(p, "res_partner"), "partner_id", "left").select(
            F.col("id").alias("user_id"), F.coalesce("partner_name", "login").alias("cashier_name")
        )
        return self.pos.small(dim, "res_users")

    @cached_property
    def waiters(self) -> DataFrame:
        w = self.pos.raw("hr_employee").select(F.col("id").alias("employee_id"), F.col("name").alias("waiter_name"))
        return self.pos.small(w, "hr_employee")

    @cached_property
    def methods(self) -> DataFrame:
        m = self.pos.raw("pos_payment_method").select(
            F.col("id").alias("payment_method_id"),
            F.col("name").alias("payment_method_name"),
            "journal_id",
            "journal_type",
            labels.payment_type(F.col("name"), F.col("journal_type")).alias("method_type"),
        )
        return self.pos.small(m, "pos_payment_method")

    # -- facts -----------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        f = self.f
        sold = utc_bounds(f) if f.date_to - f.date_from <= SHORT_PERIOD else None
        o = add_local_columns(self.pos.current_orders(sold), f.tz).where(order_predicate(f))
        if f.products:
            hits = self.pos.raw("pos_order_line").where(F.col("product_id").isin(list(f.products)))
            o = o.join(hits.select(F.col("order_id").alias("id")), "id", "left_semi")
        if f.categories:
            cat_products = self.pos.raw("product_product").where(F.col("categ_id").isin(list(f.categories)))
            hits = self.pos.raw("pos_order_line").join(
                self.pos.small(cat_products.select(F.col("id").alias("product_id")), "product_product"), "product_id", "left_semi"
            )
            o = o.join(hits.select(F.col("order_id").alias("id")), "id", "left_semi")
        if f.methods:
            hits = self.pos.raw("pos_payment").where(F.col("payment_method_id").isin(list(f.methods)))
            o = o.join(hits.select(F.col("pos_order_id").alias("id")), "id", "left_semi")
        return o

    def with_orders(self, orders: DataFrame) -> "Scope":
        """The same scope limited to ``orders``, some rows of its own orders."""
        out = Scope(self.pos, self.f)
        out.__dict__["orders"] = orders
        return out

    @cached_property
    def basis_orders(self) -> DataFrame:
        """``O`` for sums of the metric basis: with ``order_qty``, the quantity of all lines, where the basis is quantity."""
        if self.f.basis != "qty":
            return self.orders
        if self.sums:
            return self.sums["orders"].withColumn("order_qty", F.coalesce("all_quantity", zero()))
        sums = self.per_order_lines(F.sum("qty").alias("order_qty"), known_product=False, line_test=False)
        joined = self.orders.join(sums.withColumnRenamed("order_id", "id"), "id", "left")
        return joined.withColumn("order_qty", F.coalesce("order_qty", zero()))

    def _order_side(self) -> DataFrame:
        return self.orders.select(F.col("id").alias("order_id"), *ORDER_KEYS)

    @cached_property
    def all_lines(self) -> DataFrame:
        """Lines of the filtered orders, one per line id, unknown products included."""
        return self._lines_where()

    def _lines_where(self, *tests: Column) -> DataFrame:
        """Lines of the filtered orders that pass ``tests`` on their own columns.

        The tests run before the join, at the scan; re-sent copies of a line are identical, so removing copies
        afterwards gives the same rows.
        """
        ln = self.all_lines if self.written else self.pos.raw("pos_order_line").select(*LINE_COLUMNS)
        for test in tests:
            ln = ln.where(test)
        if self.written:
            return ln
        return self.pos.dealt_by_order(ln, "order_id").join(self._order_side(), "order_id").dropDuplicates(["order_id", "id"])

    @cached_property
    def lines(self) -> DataFrame:
        """``L``: lines with a known product, labelled."""
        return self.all_lines.join(self.products, "product_id")

    @cached_property
    def filtered_lines(self) -> DataFrame:
        """Lines a line-level report counts: ``L`` plus the line's own product/category test."""
        return self.lines_where()

    def lines_where(self, *tests: Column) -> DataFrame:
        """``filtered_lines`` that pass ``tests`` on columns of the line table."""
        own = [F.col("product_id").isin(list(self.f.products))] if self.f.products else []
        ln = self._lines_where(*own, *tests).join(self.products, "product_id") if own or tests else self.lines
        if self.f.categories:
            ln = ln.where(F.col("category_id").isin(list(self.f.categories)))
        return ln

    @cached_property
    def all_payments(self) -> DataFrame:
        """Payments of the filtered orders, one per payment id (methods not checked)."""
        pm = self.pos.raw("pos_payment").select(*PAYMENT_COLUMNS).withColumnRenamed("pos_order_id", "order_id")
        return self.pos.dealt_by_order(pm, "order_id").join(self._order_side(), "order_id").dropDuplicates(["order_id", "id"])

    @cached_property
    def payments(self) -> DataFrame:
        """``P``: payments joined to their (known) method."""
        return self.all_payments.join(self.methods, "payment_method_id")

    def materialized(self, folder: str) -> "Scope":
        """The same scope reading its fact sets from tables written once below ``folder``.

        For building many sections from one filter: the latest-version step,
        the filter and the line/payment joins run once, lineage is cut (a lost
        executor re-reads the written tables instead of recomputing), and
        every section scans the small filtered tables.  ``folder`` should be a
        new folder in the shared work area.
        """
        out = Scope(self.pos, self.f, self.stored)
        spark = self.pos.spark
        root = folder.rstrip("/")
        self.orders.drop("note", "write_date").write.mode("errorifexists").parquet(f"{root}/orders")
        out.__dict__["orders"] = spark.read.parquet(f"{root}/orders")
        # Lines and payments join the written orders, not the whole latest-version plan again.
        facts = {name: getattr(out, name) for name in ("all_lines", "payments")}
        with ThreadPoolExecutor(len(facts)) as pool:
            list(pool.map(lambda name: facts[name].write.mode("errorifexists").parquet(f"{root}/{name}"), facts))
        out.__dict__ |= {name: spark.read.parquet(f"{root}/{name}") for name in facts}
        out.written = True
        return out

    def with_sums(self, folder: str) -> "Scope":
        """This written scope with what many of its reports need added up once, in tables below ``folder``.

        ``products`` has a row per branch and product, ``orders`` every order with the sums of its lines, and ``payments`` a row
        per day, branch, cashier and method name.  Reports add these up instead of reading all lines again; an order lies
        in one row of the last two, so that distinct orders become plain counts.
        """
        tables = {"products": self._product_sums, "orders": self._orders_with_line_sums, "payments": self._payment_sums}
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(lambda name: tables[name]().write.mode("errorifexists").parquet(f"{folder}/{name}"), tables))
        out = Scope(self.pos, self.f, self.stored)
        out.__dict__ |= {name: getattr(self, name) for name in ("orders", "all_lines", "payments")}
        out.written, out.sums = True, {name: self.pos.spark.read.parquet(f"{folder}/{name}") for name in tables}
        return out

    def _product_sums(self) -> DataFrame:
        psi, qty = F.col("price_subtotal_incl"), F.col("qty")
        sums = {
            "quantity_sold": qty, "gross_sales": F.when(qty >= 0, psi).otherwise(zero()), "net_sales": psi, "net_excl": F.col("price_subtotal"),
            "refund_quantity": neg_abs(qty), "refund_amount": neg_abs(psi), "discount_amount": discount_amount(qty, F.col("price_unit"), F.col("discount")),
        }
        return self.filtered_lines.groupBy("config_id", "product_id").agg(*[F.sum(value).alias(name) for name, value in sums.items()])

    def _orders_with_line_sums(self) -> DataFrame:
        """Every order with sums of the lines that line-level reports count, null without any, and of ``all`` its lines."""
        counted = F.col("category_label").isNotNull()
        for column, ids in (("product_id", self.f.products), ("category_id", self.f.categories)):
            if ids:
                counted &= F.col(column).isin(list(ids))
        psi, qty = F.col("price_subtotal_incl"), F.col("qty")
        basis = {"excl": F.col("price_subtotal"), "qty": qty}.get(self.f.basis, psi)
        given = discount_amount(qty, F.col("price_unit"), F.col("discount"))
        sums = {
            "basis_gross": F.when(qty >= 0, basis).otherwise(zero()), "basis_net": basis, "net_sales": psi, "quantity_sold": qty,
            "refunds": neg_abs(psi), "refund_quantity": neg_abs(qty), "discounts": F.col("given"),
        }
        per_order = (
            self.all_lines.join(self.products, "product_id", "left")
            .select("order_id", "qty", given.alias("given"), "price_subtotal", "price_subtotal_incl", "discount", counted.alias("counted"))
            .groupBy(F.col("order_id").alias("id"))
            .agg(
                F.count_if("counted").alias("line_count"), *[F.sum(F.when(F.col("counted"), value)).alias(name) for name, value in sums.items()],
                F.max(F.col("counted") & (psi < 0)).alias("refunded"), F.max(F.col("counted") & (F.col("discount") > 0)).alias("discounted"),
                F.sum("qty").alias("all_quantity"), F.sum("given").alias("all_discounts"),
            )
        )
        return self.orders.join(per_order, "id", "left")

    def _payment_sums(self) -> DataFrame:
        return self.payments.groupBy("local_date", "config_id", "user_id", "payment_method_name").agg(
            F.sum("amount").alias("amount"), F.countDistinct("order_id").alias("order_count")
        )

    @property
    def added_payments(self) -> DataFrame:
        """Payments by day, branch, cashier and method name: their sums if these are kept, else each payment."""
        return self.sums["payments"] if self.sums else self.payments

    def paying_orders(self) -> Column:
        """Number of different orders in a group of ``added_payments`` with one method name."""
        return F.coalesce(F.sum("order_count"), F.lit(0)) if self.sums else F.countDistinct("order_id").cast("bigint")

    @cached_property
    def sold_orders(self) -> DataFrame | None:
        """Orders that have lines to count, with the sums of these, if they are kept (``with_sums``)."""
        return self.sums["orders"].where(F.col("line_count") > 0) if self.sums else None

    def for_each_branch(self) -> "Scope":
        """A written scope whose reports are made for every branch at once, with the branch as column ``of_branch``."""
        out = Scope(self.pos, self.f, self.stored)
        out.sums = {name: rows.where("config_id is not null").withColumn("of_branch", F.col("config_id")) for name, rows in self.sums.items()}
        for name in ("orders", "all_lines", "payments"):
            out.__dict__[name] = getattr(self, name).where("config_id is not null").withColumn("of_branch", F.col("config_id"))
        out.written, out.by = True, ("of_branch",)
        return out

    def summed(self, rows: DataFrame, *sums: Column) -> DataFrame:
        """``sums`` over all ``rows``: one row, or one for each value of ``by``."""
        return rows.groupBy(*self.by).agg(*sums)

    def stored_rows(self, name: str) -> DataFrame | None:
        """Rows of a stored daily table that add up to this scope's figures, or None to read the facts instead."""
        if self.sums:
            return self.sums["products"].join(self.products, "product_id") if name == "products" else None
        rows = self.stored.rows(name, self.f, self.products) if self.stored else None
        if rows is None or not self.by:
            return rows
        return rows.where("config_id is not null").withColumn("of_branch", F.col("config_id"))

    # -- per-order sums -------------------------------------------------------
    def _by_order(self, rows: DataFrame) -> DataFrame:
        return self.pos.dealt_by_order(rows, "order_id") if self.pos.order_partitions else rows.repartition("order_id")

    def per_order_payments(self, *aggs: Column, known_method: bool = True) -> DataFrame:
        """``aggs`` over each order's payments (one per id, of a known method unless told otherwise), keyed ``order_id``.

        Payments are repartitioned by order id once; the copy removal and the
        per-order sums then run without another shuffle, and the result joins
        the filtered orders (partitioned by id) without one either.  Orders
        outside the filter drop out at that join.
        """
        if self.written and known_method:
            return self.payments.groupBy("order_id").agg(*aggs)
        p = self.pos.raw("pos_payment").select(*PAYMENT_COLUMNS).withColumnRenamed("pos_order_id", "order_id")
        p = self._by_order(p).dropDuplicates(["order_id", "id"])
        if known_method:
            p = p.join(self.methods, "payment_method_id")
        return p.groupBy("order_id").agg(*aggs)

    def per_order_lines(self, *aggs: Column, known_product: bool = True, line_test: bool = True) -> DataFrame:
        """``aggs`` over each order's lines (one per id), keyed ``order_id``.

        By default only lines with a known product that pass the line's own
        product/category test count; ``known_product=False, line_test=False``
        takes every line of the order.
        """
        if self.written:
            return (self.filtered_lines if line_test else self.all_lines).groupBy("order_id").agg(*aggs)
        ln = self.pos.raw("pos_order_line").select(*LINE_COLUMNS)
        if not line_test:
            pass
        elif known_product or self.f.products or self.f.categories:
            ln = ln.join(self.products.select("product_id", "category_id"), "product_id")
            if self.f.products:
                ln = ln.where(F.col("product_id").isin(list(self.f.products)))
            if self.f.categories:
                ln = ln.where(F.col("category_id").isin(list(self.f.categories)))
        return self._by_order(ln).dropDuplicates(["order_id", "id"]).groupBy("order_id").agg(*aggs)

    # -- label helpers ---------------------------------------------------
    def with_order_labels(self, df: DataFrame, *, branch=False, session=False, cashier=False, waiter=False) -> DataFrame:
        """Attach display names for the order keys present in ``df`` (left joins: ids not found stay null)."""
        if branch:
            df = df.join(self.branches, "config_id", "left")
        if session:
            df = df.join(self.sessions.select("session_id", "session_name"), "session_id", "left")
        if cashier:
            df = df.join(self.cashiers, "user_id", "left")
        if waiter:
            df = df.join(self.waiters, "employee_id", "left")
        return df
