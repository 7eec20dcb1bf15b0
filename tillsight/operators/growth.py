"""Longer views: branch sales month by month, and products that are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import zero
from tillsight.plans.scope import Scope


def branch_monthly_growth(scope: Scope) -> DataFrame:
    """Net sales per branch and local month, against the month before and the same month a year earlier.

    Months without orders between a branch's first and last one count as zero.
    """
    sold = scope.orders.groupBy(F.struct("config_id").alias("branch"), F.trunc("local_date", "month").alias("month")).agg(
        F.count("*").alias("order_count"), F.sum("amount_total").alias("net_sales")
    )
    months = sold.groupBy("branch").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    full = months.join(sold, ["branch", "month"], "left").withColumns({"order_count": F.coalesce("order_count", F.lit(0)), "net_sales": F.coalesce("net_sales", zero())})

    def earlier(ago: int, name: str) -> DataFrame:
        return full.select("branch", F.add_months("month", ago).alias("month"), F.col("net_sales").alias(name))

    def growth(before: str) -> Column:
        past = F.col(before).cast("double")
        return F.when(past > 0, (F.col("net_sales") - F.col(before)).cast("double") / past * 100)

    out = full.join(earlier(1, "previous_month_sales"), ["branch", "month"], "left").join(earlier(12, "last_year_sales"), ["branch", "month"], "left")
    return out.select(
        "branch.config_id", "month", "order_count", *[F.col(c).cast("double").alias(c) for c in ("net_sales", "previous_month_sales", "last_year_sales")],
        growth("previous_month_sales").alias("month_growth_percentage"), growth("last_year_sales").alias("year_growth_percentage"),
    )


def product_pairs(scope: Scope) -> DataFrame:
    """Products found in the same orders: shared orders, support, confidence both ways and lift.

    Pairs are formed within one order's basket, which is as long as a receipt.
    """
    sold = scope.lines_where(F.col("qty") > 0)
    baskets = sold.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    singles = baskets.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    later = lambda a, i: F.transform(F.slice("basket", i + 2, F.size("basket")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("basket", later))).alias("pair")).groupBy("pair.product_a", "pair.product_b").agg(F.count("*").alias("order_count"))
    pairs = pairs.join(singles.select(F.col("product").alias("product_a"), F.col("orders").alias("a")), "product_a")
    pairs = pairs.join(singles.select(F.col("product").alias("product_b"), F.col("orders").alias("b")), "product_b").withColumn("n", baskets.agg(F.count("*")).scalar())
    both = F.col("order_count").cast("double")
    return pairs.select(
        "product_a", "product_b", "order_count", (both / F.col("n")).alias("support"), (both / F.col("a")).alias("confidence_a_b"),
        (both / F.col("b")).alias("confidence_b_a"), (both * F.col("n") / (F.col("a").cast("double") * F.col("b"))).alias("lift"),
    )
