"""Access to the point-of-sale tables.

``PosTables`` reads each table with its explicit schema and hands out:

* the raw facts (order change export, lines, payments) for the ingest jobs;
* ``current_orders()``: one row per order id in its latest saved version;
* dimensions, marked for broadcast only if the size of their files, which
  Spark lists anyway, is within a bound; a larger one is joined like any other
  table (sort-merge), so a dimension that grows with the business never turns
  into an oversized broadcast.

Tables are located by a folder holding ``<name>.parquet`` datasets, or by an
explicit ``{table: path}`` mapping; ``rows`` hands in tables as DataFrames and
``orders`` the current-orders table that the load job keeps.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.sources.schemas import SCHEMAS

# Largest dimension, in bytes of its files, that is broadcast to every task.  Ids and labels hardly compress, so a few
# times as much memory is needed.
BROADCAST_MAX_BYTES = 10 << 20

# Stored bytes of the sales tables for each partition by order id, and up to which Spark's own choice of partitions does.
# Joined and summed up, these rows take some fifty times as much memory.
PARTITION_BYTES, FEW_BYTES = 16 << 20, 160 << 20


class PosTables:
    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        *,
        orders: DataFrame | None = None,
        rows: Mapping[str, DataFrame] | None = None,
        broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
        sales_bytes: int | None = None,
    ):
        self.spark = spark
        self.paths = dict(paths)
        self.loaded_orders = orders
        self.rows = dict(rows or {})
        self.broadcast_max_bytes = broadcast_max_bytes
        self._sales_bytes = sales_bytes
        self._small: dict[str, bool] = {}
        self._columns: dict[str, list[str]] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, *, orders: DataFrame | None = None, **elsewhere: str) -> "PosTables":
        """Tables below ``folder``; ``elsewhere`` names other paths, ``orders`` an already loaded current-orders table."""
        folder = folder.rstrip("/")
        return cls(spark, {name: f"{folder}/{name}.parquet" for name in SCHEMAS} | elsewhere, orders=orders)

    # -- raw reads -----------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name in self.rows:
            return self.rows[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.paths[name])

    def has_column(self, name: str, column: str) -> bool:
        """Does the stored table have this (optional) column?  Reads only file footers, once."""
        if name not in self._columns:
            self._columns[name] = self.spark.read.parquet(self.paths[name]).columns
        return column in self._columns[name]

    # -- dimensions ----------------------------------------------------
    def is_small(self, name: str) -> bool:
        """Is the table, by the size that Spark's planner knows for it, small enough to broadcast?  Runs no job."""
        if name not in self._small:
            self._small[name] = planned_bytes(self.raw(name)) <= self.broadcast_max_bytes
        return self._small[name]

    def small(self, df: DataFrame, name: str) -> DataFrame:
        """Broadcast ``df`` (derived from table ``name``) only when the table is proven small."""
        return F.broadcast(df) if self.is_small(name) else df

    def dim(self, name: str) -> DataFrame:
        return self.small(self.raw(name), name)

    # -- facts -----------------------------------------------------------
    @cached_property
    def order_partitions(self) -> int | None:
        """Partitions by order id that keep a task's memory the same however large the sales tables are.

        None leaves their number to Spark: for small tables, and for orders that are loaded, maybe in buckets.
        ``sales_bytes`` tells the size of tables handed in as ``rows``.
        """
        if self.loaded_orders is not None:
            return None
        size = self._sales_bytes
        if size is None:
            size = sum(planned_bytes(self.raw(name)) for name in ("pos_order", "pos_order_line") if name not in self.rows)
        if size <= FEW_BYTES:
            return None
        # A join keeps a partitioning of its inputs only if it has at least the session's number of partitions.
        return max(size // PARTITION_BYTES + 1, int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    def dealt_by_order(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` in ``order_partitions`` by their order id ``key``, so that they join the current orders in place."""
        return rows.repartition(self.order_partitions, key) if self.order_partitions else rows

    def current_orders(self, sold: tuple[datetime, datetime] | None = None) -> DataFrame:
        """Latest saved version of every order (all states), or of those with a version sold in the period ``sold``.

        Versions of one order share an id; the one with the greatest
        write_date wins and re-sent copies are identical, so any of them may be
        kept.  ``row_number() = 1`` lets Spark keep only each partition's best
        row per id before the shuffle.  With a period, only the orders it
        concerns are shuffled: their ids come from a scan that the period prunes.
        """
        if self.loaded_orders is not None:
            return self.loaded_orders
        versions = self.raw("pos_order")
        if sold:
            ids = versions.where((F.col("date_order") >= F.lit(sold[0])) & (F.col("date_order") < F.lit(sold[1]))).select("id")
            versions = versions.join(ids, "id", "left_semi")
        return latest_versions(self.dealt_by_order(versions, "id"))


def planned_bytes(rows: DataFrame) -> int:
    """Size that Spark's planner knows for ``rows``: for a table, that of its files.  Runs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def latest_versions(orders: DataFrame, key: str = "id", version: str = "write_date") -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return orders.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")
