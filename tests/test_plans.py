"""Shuffle budgets of representative reports, with fact tables too large to broadcast.

Broadcast of non-dimension sides is switched off (as for very large inputs) and adaptive
execution too, so the static plan is what is counted.  Each report should shuffle the order
versions once (by order id), lines and payments once each (by order id), and its result once.
"""

import pytest

from helpers import data_dir, same_rows
from tillsight import catalog
from tillsight.operators import closing, grouped, orders, payments, tax
from tillsight.plans.scope import Scope
from tillsight.sources.clustered import bucket_count
from tillsight.sources.tables import PosTables

BUDGET = {
    "top_products": 3,
    "refund_by_cashier": 3,
    "grouped_by_branch": 3,
    "order_payment_names": 2,
    "kpi_order_totals": 2,
    "daily_closing": 4,
    "branch_comparison": 10,
}


@pytest.fixture()
def large_input_plans(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


def shuffles_of(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "Exchange" in line and "BroadcastExchange" not in line and "ReusedExchange" not in line]


@pytest.mark.parametrize("name", sorted(BUDGET))
def test_shuffle_budget(large_input_plans, name):
    df = getattr(catalog, name)(large_input_plans, data_dir("sf0.001"))
    shuffles = shuffles_of(df)
    assert len(shuffles) == BUDGET[name], "\n".join(shuffles)


def test_more_sales_make_more_partitions_not_larger_ones(large_input_plans):
    spark = large_input_plans
    small = PosTables.from_folder(spark, data_dir("odd"))
    tables = PosTables(spark, small.paths, sales_bytes=400 << 20)
    assert small.order_partitions is None and tables.order_partitions == 26
    assert PosTables(spark, small.paths, sales_bytes=4000 << 20).order_partitions == 251
    assert bucket_count(small, 1000) > bucket_count(small)
    budgets = {grouped.grouped_report: "grouped_by_branch", closing.daily_closing: "daily_closing", payments.order_payment_names: "order_payment_names"}
    for report, name in budgets.items():
        args = ("branch",) if report is grouped.grouped_report else ()
        dealt = report(Scope(tables, catalog.ALL_SALES), *args)
        by_order = [line for line in shuffles_of(dealt) if ", 26)" in line]
        assert len(by_order) >= 2 and len(shuffles_of(dealt)) == BUDGET[name], shuffles_of(dealt)
        ok, diff, a, b = same_rows(dealt.collect(), report(Scope(small, catalog.ALL_SALES), *args).collect())
        assert ok, (name, a, b, diff)


#: Reports over order lines.
LINE_REPORTS = {
    "tax_by_category": tax.tax_by_category,
    "grouped_by_product": lambda scope: grouped.grouped_report(scope, "product"),
    "grouped_by_category": lambda scope: grouped.grouped_report(scope, "category"),
    "grouped_by_session": lambda scope: grouped.grouped_report(scope, "session"),
    "grouped_by_branch": lambda scope: grouped.grouped_report(scope, "branch"),
    "grouped_by_cashier": lambda scope: grouped.grouped_report(scope, "cashier"),
    "grouped_by_day": lambda scope: grouped.grouped_report(scope, "day"),
    "grouped_by_hour": lambda scope: grouped.grouped_report(scope, "hour"),
    "grouped_by_month": lambda scope: grouped.grouped_report(scope, "month"),
    "grouped_by_waiter": lambda scope: grouped.grouped_report(scope, "waiter"),
    "grouped_by_week": lambda scope: grouped.grouped_report(scope, "week"),
    "grouped_by_weekday": lambda scope: grouped.grouped_report(scope, "weekday"),
    "grouped_by_year": lambda scope: grouped.grouped_report(scope, "year"),
    "kpi_line_totals": orders.kpi_line_totals,
}


@pytest.mark.parametrize("name", LINE_REPORTS)
def test_line_reports_join_and_sum_in_partitions_for_the_tables_size(large_input_plans, name):
    paths = PosTables.from_folder(large_input_plans, data_dir("sf0.001")).paths
    tables = PosTables(large_input_plans, paths, sales_bytes=400 << 20)
    shuffles = shuffles_of(LINE_REPORTS[name](Scope(tables, catalog.ALL_SALES)))
    by_order = [line for line in shuffles if ", 26)" in line]
    assert len(by_order) == 2 and not any("order_id" in line for line in shuffles if line not in by_order), shuffles
