"""Stored daily tables that reports add up instead of reading every order and line.

A stored table keeps sums by local date and some ids.  It can answer a request exactly if it has a column for everything
the request restricts, and if it was made for the same states and time zone; then its rows for the asked dates and ids
add up to the report.  Any other request reads the orders themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillsight.filters import DEFAULT_TZ, VALID_STATES, Filters

#: Stored figures are doubles of exact decimals; as decimals again, they add up without rounding.
EXACT = "decimal(38,9)"


@dataclass(frozen=True)
class StoredSums:
    """The results of ``cubes.hourly_staff_sales``, ``cubes.hourly_lines`` and ``cubes.daily_products``, as far as they are kept."""

    orders: DataFrame | None = None
    lines: DataFrame | None = None
    products: DataFrame | None = None
    tz: str = DEFAULT_TZ

    def rows(self, name: str, f: Filters, products: DataFrame) -> DataFrame | None:
        """Rows of table ``name`` that add up to what ``f`` asks for, or None if the table can't tell.

        They have ``local_date``, ``local_ts`` if the table keeps hours, and the columns of the dimension ``products`` if it
        keeps products.
        """
        rows = getattr(self, name)
        if rows is None or f.tz != self.tz or set(f.states) != set(VALID_STATES):
            return None
        rows = rows.where(F.col("local_date").between(F.lit(f.date_from), F.lit(f.date_to)))
        if "product_id" in rows.columns:
            rows = rows.join(products, "product_id")
        limits = {
            "company_id": f.companies, "config_id": f.branches, "user_id": f.cashiers, "employee_id": f.waiters,
            "product_id": f.products, "category_id": f.categories, "payment_method_id": f.methods,
        }
        for column, ids in limits.items():
            if ids and column not in rows.columns:
                return None
            if ids:
                rows = rows.where(F.col(column).isin(list(ids)))
        if "local_hour" in rows.columns:
            rows = rows.withColumn("local_ts", F.expr("cast(local_date as timestamp_ntz) + make_dt_interval(0, local_hour)"))
        return rows.withColumns({s.name: F.col(s.name).cast(EXACT) for s in rows.schema if s.dataType == DoubleType()})
