"""Sales tables laid out for reports: current orders, lines and payments in the same buckets of order ids.

Reports join lines and payments to their orders by order id.  In tables bucketed by that id the join finds both sides in
place, so neither lines nor payments are shuffled, however many there are.  Product and method ids also get Bloom
filters, so that a search for a rare product skips most row groups.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.tables import PosTables, planned_bytes

#: Bytes of lines, as stored, that one bucket should hold: a task joins and sums up a bucket in some fifty times as much memory.
BUCKET_BYTES = 8 << 20
#: The most buckets that Spark allows a table by default.
MOST_BUCKETS = 100_000


def bucket_count(pos: PosTables, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets that keep the lines of one near ``bucket_bytes``, and at least one for every core."""
    buckets = max(planned_bytes(pos.raw("pos_order_line")) // bucket_bytes + 1, pos.spark.sparkContext.defaultParallelism)
    return min(buckets, MOST_BUCKETS)


def cluster_sales(pos: PosTables, folder: str, buckets: int | None = None) -> PosTables:
    """Write the current orders and each line and payment once below ``folder``, a new one; returns tables that read them.

    The tables are registered in the session's catalog under new names, which is where Spark keeps their buckets.
    Lines and payments without an order are left out, since no report counts them.
    """
    buckets = buckets or bucket_count(pos)
    run = uuid.uuid4().hex

    def write(rows: DataFrame, name: str, key: str, *searched: str) -> DataFrame:
        table = f"{name}_{run}"
        writer = rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", f"{folder.rstrip('/')}/{name}")
        for column in searched:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.saveAsTable(table)
        return pos.spark.table(table)

    def once(name: str, key: str) -> DataFrame:
        return pos.raw(name).where(F.col(key).isNotNull()).repartition(buckets, key).dropDuplicates([key, "id"])

    orders = write(pos.current_orders().repartition(buckets, "id"), "pos_order", "id")
    rows = {
        "pos_order_line": write(once("pos_order_line", "order_id"), "pos_order_line", "order_id", "product_id"),
        "pos_payment": write(once("pos_payment", "pos_order_id"), "pos_payment", "pos_order_id", "payment_method_id"),
    }
    return PosTables(pos.spark, pos.paths, orders=orders, rows=pos.rows | rows, broadcast_max_bytes=pos.broadcast_max_bytes)
