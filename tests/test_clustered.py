"""Sales tables in buckets of order ids: same reports, no shuffle of lines, and rare products read few rows."""

import pytest

from helpers import data_dir, same_rows
from tillsight.catalog import ALL_SALES
from tillsight.operators import closing, payments, products
from tillsight.plans.scope import Scope
from tillsight.sources.clustered import cluster_sales
from tillsight.sources.tables import PosTables


@pytest.fixture()
def without_broadcasts(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    for key, value in zip(saved, ("-1", "false")):
        spark.conf.set(key, value)
    yield spark
    for key, value in saved.items():
        spark.conf.set(key, value)


def plan(df):
    return df._jdf.queryExecution().executedPlan()


def rows_read(df, column):
    """Rows that the scans with ``column`` gave when ``df`` was collected."""
    df.collect()
    leaves = plan(df).collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans if column in scan.toString())


def test_reports_over_clustered_tables(spark, tmp_path):
    pos = PosTables.from_folder(spark, data_dir("odd"))
    tables = cluster_sales(pos, f"{tmp_path}/sales", 8)
    for filters in (ALL_SALES, ALL_SALES.with_(products=(5,)), ALL_SALES.with_(methods=(2,))):
        for report in (products.top_products, payments.payment_methods, closing.daily_closing):
            ok, diff, a, b = same_rows(report(Scope(tables, filters)).collect(), report(Scope(pos, filters)).collect())
            assert ok, (report, a, b, diff)


def test_lines_are_joined_without_a_shuffle(without_broadcasts, tmp_path):
    spark = without_broadcasts
    tables = cluster_sales(PosTables.from_folder(spark, data_dir("sf0.01")), f"{tmp_path}/sales", 16)
    shuffles = [line for line in plan(products.top_products(Scope(tables, ALL_SALES))).toString().split("\n") if "Exchange hash" in line]
    assert len(shuffles) == 1 and "hashpartitioning(product_id" in shuffles[0], shuffles


def test_a_rare_product_reads_few_rows(without_broadcasts, tmp_path):
    spark = without_broadcasts
    tables = cluster_sales(PosTables.from_folder(spark, data_dir("sf0.01")), f"{tmp_path}/sales", 64)
    lines = tables.raw("pos_order_line")
    rare = lines.groupBy("product_id").count().orderBy("count", "product_id").first()
    found = lines.where(f"product_id = {rare.product_id}").select("order_id", "product_id")
    assert found.count() == rare["count"]
    assert rows_read(found, "product_id") < lines.count() / 2
