"""Aggregate measures shared by the line-level and order-level reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import discount_amount, dsum, neg_abs, zero


def line_basis(basis: str) -> Column:
    """Per-line value of the metric basis; ``net`` reads like ``incl``."""
    if basis == "excl":
        return F.col("price_subtotal")
    if basis == "qty":
        return F.col("qty")
    return F.col("price_subtotal_incl")


def order_basis(basis: str) -> Column:
    """Per-order value of the metric basis; ``qty`` needs ``Scope.basis_orders``, which carry the order's quantity."""
    if basis == "excl":
        return F.col("amount_total") - F.col("amount_tax")
    if basis == "qty":
        return F.col("order_qty")
    return F.col("amount_total")


def line_discount() -> Column:
    return discount_amount(F.col("qty"), F.col("price_unit"), F.col("discount"))


def gross_sales() -> Column:
    """Σ price incl. tax over non-negative quantities."""
    return dsum(F.when(F.col("qty") >= 0, F.col("price_subtotal_incl")).otherwise(zero()))


def net_sales() -> Column:
    return dsum(F.col("price_subtotal_incl"))


def refund_amount() -> Column:
    return dsum(neg_abs(F.col("price_subtotal_incl")))


def refund_quantity() -> Column:
    return dsum(neg_abs(F.col("qty")))


def discount_sum() -> Column:
    return dsum(line_discount())


def quantity() -> Column:
    return dsum(F.col("qty"))


def ranked(df: DataFrame, order: list[Column], limit: int | None, rank_col: str = "rank", by: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first ``limit`` rows in ``order``, for each value of ``by`` if given, and number them from 1.

    The order must be total (ids as the last key) so the cut is repeatable.
    ``limit`` keeps the sort a per-partition top-k; the numbering then runs
    over at most ``limit`` rows.
    """
    if by:
        numbered = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        return numbered if limit is None else numbered.where(F.col(rank_col) <= limit)
    top = df.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_parts(*parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row holding the columns of several single-row aggregates, or one for each value of ``by`` in the first part.

    Each part becomes a scalar subquery returning a struct, so no join is
    planned; every part must be a global aggregate (exactly one row).  With
    ``by`` the parts are joined, and numbers that a part lacks are zero.
    """
    if by:
        return reduce(lambda left, right: left.join(right, list(by), "left"), parts).fillna(0)
    spark = parts[0].sparkSession
    structs = [p.select(F.struct(*p.columns)).scalar().alias(f"_p{i}") for i, p in enumerate(parts)]
    return spark.range(1).select(*structs).select(*[f"_p{i}.*" for i in range(len(parts))])
