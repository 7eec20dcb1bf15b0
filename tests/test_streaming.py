"""Live queries: the result after streaming the feed in chunks, with restarts, equals the batch result."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from helpers import POS_TABLES, data_dir
from tillsight.catalog import FULL_PERIOD
from tillsight.sources.schemas import POS_ORDER


def split_feed(src: str, dst: str, parts: int) -> None:
    """Copy the dimensions and cut the facts into ``parts`` chunk files (lines in an order of their own)."""
    for t in POS_TABLES:
        table = pq.read_table(f"{src}/{t}.parquet")
        if t == "pos_order":
            table = table.sort_by([("write_date", "ascending")])
        elif t == "pos_payment":
            table = table.sort_by([("payment_date", "ascending")])
        elif t == "pos_order_line":
            table = table.sort_by([("order_id", "descending")])
        else:
            pq.write_table(table, f"{dst}/{t}.parquet")
            continue
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), f"{dst}/{t}-{i:03d}.parquet")


def stage(src_dir: str, feed_dir: str, upto: int, parts: int) -> None:
    """Make chunks 0..upto-1 visible in ``feed_dir`` (the stream sees new files appear)."""
    import shutil

    for t in POS_TABLES:
        import os

        if os.path.exists(f"{src_dir}/{t}.parquet"):
            if not os.path.exists(f"{feed_dir}/{t}.parquet"):
                shutil.copy(f"{src_dir}/{t}.parquet", f"{feed_dir}/{t}.parquet")
        for i in range(upto):
            name = f"{t}-{i:03d}.parquet"
            if os.path.exists(f"{src_dir}/{name}") and not os.path.exists(f"{feed_dir}/{name}"):
                shutil.copy(f"{src_dir}/{name}", f"{feed_dir}/{name}")


def run_in_chunks(spark, tmp_path, query, parts=3):
    src = data_dir("sf0.001")
    chunks = tmp_path / "chunks"
    feed = tmp_path / "feed"
    chunks.mkdir()
    feed.mkdir()
    split_feed(src, str(chunks), parts)
    out = str(tmp_path / "out")
    result = None
    for upto in range(1, parts + 1):
        stage(str(chunks), str(feed), upto, parts)
        result = query(spark, str(feed), out_root=out)
    # A restart with nothing new changes nothing.
    again = query(spark, str(feed), out_root=out)
    return src, result, again


def test_chunk_files_cover_the_table(tmp_path):
    src = data_dir("sf0.001")
    split_feed(src, str(tmp_path), 3)
    n = sum(pq.read_table(f"{tmp_path}/pos_order-{i:03d}.parquet").num_rows for i in range(3))
    assert n == pq.read_table(f"{src}/pos_order.parquet").num_rows
    assert pc.min(pq.read_table(f"{tmp_path}/pos_order-001.parquet")["write_date"]).as_py() is not None


def order(number, day, state="paid", saved=0, branch=1):
    sold = datetime(2025, 5, day, 9)
    return {"id": number, "name": f"o{number}", "date_order": sold, "state": state, "company_id": 1, "config_id": branch, "amount_total": Decimal(10), "amount_tax": Decimal(1),
            "amount_paid": Decimal(10), "write_date": sold + timedelta(hours=saved)}


def save(spark, path, rows):
    spark.createDataFrame([Row(**{c: r.get(c) for c in POS_ORDER.fieldNames()}) for r in rows], POS_ORDER).coalesce(1).write.parquet(path)


def counted(rows):
    return {r.local_date.day: r.order_count for r in rows.collect()}


def runs(out):
    return len([d for d in (out / "result").iterdir() if d.name.startswith("run-")])
