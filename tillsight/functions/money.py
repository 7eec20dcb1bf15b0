"""Money arithmetic that stays exact until the last step.

Amounts are decimals; sums of decimals do not depend on the order rows arrive
in, so every engine and every partitioning gives the same figure.  Results are
cast to double only once the aggregate is done, and ratios divide two doubles
with a zero divisor giving 0 (ANSI mode would otherwise raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero() -> Column:
    """Decimal 0 (keeps sums exact when mixed into CASE branches)."""
    return F.lit(0).cast("decimal(1,0)")


def discount_amount(qty: Column, price_unit: Column, discount: Column) -> Column:
    """|qty| x unit price x discount percent / 100, exact."""
    return F.abs(qty) * price_unit * discount * F.lit(0.01).cast("decimal(3,2)")


def neg_abs(value: Column) -> Column:
    """|value| where value < 0, else 0."""
    return F.when(value < 0, -value).otherwise(zero())


def dsum(value: Column) -> Column:
    """Exact sum, 0 when there are no rows, as double."""
    return F.coalesce(F.sum(value), zero()).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den as doubles; 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pct(num: Column, den: Column) -> Column:
    return safe_div(num, den) * F.lit(100.0)


def plain_number(value: Column) -> Column:
    """A number as text with up to four decimals and never an exponent: 100620960.8, 12, 0.125."""
    text = F.round(value.cast("decimal(38,6)"), 4).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
