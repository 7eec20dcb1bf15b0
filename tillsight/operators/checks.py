"""Checks before figures are reported: orders that don't add up, tills that miss cash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.labels import NO_BRANCH
from tillsight.functions.money import zero
from tillsight.plans.scope import Scope


def order_reconciliation(scope: Scope) -> DataFrame:
    """Orders whose lines or payments differ from the order total, to the cent; every line and payment counts once."""
    lines = scope.per_order_lines(F.sum("price_subtotal_incl").alias("line_total"), known_product=False, line_test=False)
    paid = scope.per_order_payments(F.sum("amount").alias("payment_total"), known_method=False)
    o = scope.orders.select(F.col("id").alias("order_id"), F.col("name").alias("order_reference"), "amount_total")
    o = o.join(lines, "order_id", "left").join(paid, "order_id", "left").na.fill(0, ["line_total", "payment_total"])
    o = o.withColumns({"line_difference": F.col("line_total") - F.col("amount_total"), "payment_difference": F.col("payment_total") - F.col("amount_total")})
    money = ("amount_total", "line_total", "payment_total", "line_difference", "payment_difference")
    return o.where("line_difference <> 0 or payment_difference <> 0").select("order_id", "order_reference", *[F.col(c).cast("double").alias(c) for c in money])


def session_cash_reconciliation(scope: Scope) -> DataFrame:
    """Per till session, opening balance plus cash taken against the cash counted at closing."""
    cash = scope.payments.where(F.col("journal_type") == "cash").groupBy("session_id").agg(F.sum("amount").alias("cash_taken"))
    sessions = scope.pos.raw("pos_session").select(
        F.col("id").alias("session_id"), F.col("name").alias("session_name"), "config_id",
        F.col("cash_register_balance_start").alias("opening_balance"), F.col("cash_register_balance_end_real").alias("counted_balance"),
    )
    s = sessions.join(cash, "session_id", "left").join(scope.branches, "config_id", "left").withColumn("cash_taken", F.coalesce("cash_taken", zero()))
    s = s.withColumn("expected_balance", F.col("opening_balance") + F.col("cash_taken"))
    s = s.withColumn("difference", F.col("counted_balance") - F.col("expected_balance"))
    money = ("opening_balance", "cash_taken", "expected_balance", "counted_balance", "difference")
    return s.select("session_id", "session_name", F.coalesce("branch_name", F.lit(NO_BRANCH)).alias("branch_name"), *[F.col(c).cast("double").alias(c) for c in money])
