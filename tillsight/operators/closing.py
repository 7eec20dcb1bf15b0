"""Daily closing: per local date, branch, till session and cashier, plus its detail tables.

The closing key is made of *names* (branch, session and cashier labels), so
two branches sharing a name close together and a missing branch or session
is a null that groups with other nulls.

Payments and line discounts are first reduced to one row per order (they
are already partitioned by order id), joined to the orders on the order id,
and only then grouped by the closing key: one final aggregation, and no join
that multiplies orders by their lines or payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.labels import NO_BRANCH, NO_CASHIER, NO_SESSION, NO_WAITER
from tillsight.functions.money import zero, dsum, neg_abs, safe_div
from tillsight.operators import measures as m
from tillsight.operators.payments import order_payment_names
from tillsight.plans.scope import Scope
from tillsight.workspace import work_dir

KEY = ("business_date", "branch_name", "session_name", "cashier_name")


def _with_key(scope: Scope, df: DataFrame) -> DataFrame:
    """Attach the four closing-key columns to rows carrying the order's ids and local date."""
    df = scope.with_order_labels(df, branch=True, session=True, cashier=True)
    return df.withColumns(
        {
            "business_date": F.col("local_date"),
            "cashier_name": F.coalesce(F.col("cashier_name"), F.lit(NO_CASHIER)),
        }
    )


def _type_sum(t: str) -> Column:
    return F.sum(F.when(F.col("method_type") == t, F.col("amount")).otherwise(zero()))


def daily_closing(scope: Scope) -> DataFrame:
    """Closing sheet: sales, refunds, tax, takings by payment type, discounts, session times/balances."""
    pay = scope.per_order_payments(
        _type_sum("cash").alias("cash"),
        _type_sum("bank").alias("bank"),
        _type_sum("mobile").alias("mobile"),
        _type_sum("other").alias("other"),
    )
    if scope.sums:
        o = scope.sums["orders"].withColumns({"disc": F.col("discounts"), "order_qty": F.coalesce("all_quantity", zero())}).drop("net_sales", "refunds", "discounts")
        o = o.withColumnRenamed("id", "order_id").join(pay, "order_id", "left")
    else:
        disc = scope.per_order_lines(F.sum(m.line_discount()).alias("disc"))
        o = scope.basis_orders.withColumnRenamed("id", "order_id")
        o = o.join(pay, "order_id", "left").join(disc, "order_id", "left")
    o = _with_key(scope, o)
    sess = scope.sessions
    has_end = "cash_register_balance_end_real" in sess.columns
    o = o.join(
        sess.select(
            "session_id",
            "start_at",
            "stop_at",
            "cash_register_balance_start",
            (F.col("cash_register_balance_end_real") if has_end else F.lit(None).cast("decimal(18,2)")).alias("bal_end"),
        ),
        "session_id",
        "left",
    )
    g = o.groupBy(*scope.by, *KEY).agg(
        F.max("start_at").alias("opening_time"),
        F.max("stop_at").alias("closing_time"),
        F.max("cash_register_balance_start").cast("double").alias("opening_balance"),
        F.coalesce(F.max("bal_end"), zero()).cast("double").alias("closing_balance"),
        dsum(F.when(F.col("amount_total") >= 0, m.order_basis(scope.f.basis)).otherwise(zero())).alias("total_sales"),
        dsum(F.col("amount_total")).alias("net_sales"),
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        dsum(neg_abs(F.col("amount_total"))).alias("refunds"),
        dsum(F.col("amount_tax")).alias("tax"),
        dsum(F.col("cash")).alias("cash_sales"),
        dsum(F.col("bank")).alias("bank_card_sales"),
        dsum(F.col("mobile")).alias("mobile_money_sales"),
        dsum(F.col("other")).alias("other_payment_methods"),
        dsum(F.coalesce(F.col("cash"), zero()) + F.coalesce(F.col("bank"), zero()) + F.coalesce(F.col("mobile"), zero()) + F.coalesce(F.col("other"), zero())).alias(
            "total_collected"
        ),
        dsum(F.col("disc")).alias("discounts"),
    )
    return g.withColumn("average_order_value", safe_div(F.col("total_sales"), F.col("total_orders"))).select(
        *scope.by,
        "business_date",
        "branch_name",
        "session_name",
        "opening_time",
        "closing_time",
        "opening_balance",
        "closing_balance",
        "cashier_name",
        "total_sales",
        "net_sales",
        "total_orders",
        "refunds",
        "tax",
        "cash_sales",
        "bank_card_sales",
        "mobile_money_sales",
        "other_payment_methods",
        "total_collected",
        "discounts",
        "average_order_value",
    )


def closing_payments_pivot(scope: Scope) -> DataFrame:
    """Takings per closing key by payment type, with the per-(method name, journal) list."""
    p = _with_key(scope, scope.payments)
    per_method = p.groupBy(*KEY, "payment_method_name", "journal_id", "method_type").agg(F.sum("amount").alias("amount"))
    return per_method.groupBy(*KEY).agg(
        *[dsum(F.when(F.col("method_type") == t, F.col("amount")).otherwise(zero())).alias(t) for t in ("cash", "bank", "mobile", "other")],
        F.array_sort(
            F.collect_list(F.struct(F.col("payment_method_name"), F.col("amount").cast("double").alias("amount")))
        ).alias("breakdown"),
    )


def closing_discounts(scope: Scope) -> DataFrame:
    """Discount given per closing key having lines."""
    ln = _with_key(scope, scope.filtered_lines)
    return ln.groupBy(*KEY).agg(m.discount_sum().alias("discounts"))


def closing_waiters(scope: Scope) -> DataFrame:
    """Line sales per closing key and waiter name (waiters sharing a name merge)."""
    ln = _with_key(scope, scope.with_order_labels(scope.filtered_lines, waiter=True))
    ln = ln.withColumn("waiter_name", F.coalesce(F.col("waiter_name"), F.lit(NO_WAITER)))
    return ln.groupBy(*KEY, "waiter_name").agg(dsum(m.line_basis(scope.f.basis)).alias("sales"))


def closing_payment_rows(scope: Scope) -> DataFrame:
    """Payments per branch name, session name and method name."""
    p = scope.with_order_labels(scope.payments, branch=True, session=True)
    return (
        p.withColumns(
            {
                "branch_name": F.coalesce(F.col("branch_name"), F.lit(NO_BRANCH)),
                "session_name": F.coalesce(F.col("session_name"), F.lit(NO_SESSION)),
            }
        )
        .groupBy("branch_name", "session_name", "payment_method_name")
        .agg(dsum(F.col("amount")).alias("amount"), F.countDistinct("order_id").cast("bigint").alias("order_count"))
    )


def raw_orders(scope: Scope, limit: int = 5000) -> DataFrame:
    """The latest ``limit`` orders with every label and their payment method names.

    The cut is taken first and checkpointed, so the orders are read once; labels
    and payments are then looked up for at most ``limit`` orders.
    """
    work_dir(scope.pos.spark)
    top = scope.orders.orderBy(F.desc("date_order"), F.desc("id")).limit(limit).checkpoint()
    names = order_payment_names(scope.with_orders(top))
    # Customers grow with the business: shrink them to the kept orders' customers first.
    partners = (
        scope.pos.raw("res_partner")
        .select(F.col("id").alias("partner_id"), F.col("name").alias("customer_name"))
        .join(F.broadcast(top.select("partner_id").where(F.col("partner_id").isNotNull())), "partner_id", "left_semi")
    )
    top = scope.with_order_labels(top, branch=True, session=True, cashier=True, waiter=True).join(partners, "partner_id", "left")
    top = top.join(names, top.id == names.order_id, "left")
    empty = F.lit("")
    return top.select(
        "id",
        F.col("name").alias("order_reference"),
        "date_order",
        "branch_name",
        "session_name",
        F.coalesce(F.col("cashier_name"), empty).alias("cashier_name"),
        F.coalesce(F.col("waiter_name"), empty).alias("waiter_name"),
        F.coalesce(F.col("customer_name"), empty).alias("customer_name"),
        F.col("state").alias("order_state"),
        F.col("amount_total").cast("double").alias("total_amount"),
        F.col("amount_tax").cast("double").alias("tax"),
        F.col("amount_paid").cast("double").alias("paid_amount"),
        F.col("amount_return").cast("double").alias("return_amount"),
        F.coalesce(F.col("payment_methods"), empty).alias("payment_methods"),
    )
