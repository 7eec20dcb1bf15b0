"""Ready-made report jobs: each takes a Spark session and the folder holding the
tables (``<folder>/<table>.parquet``) and returns the report as a DataFrame.

Unless a ``Filters`` value is given, a job reports on every sale there is, of
all companies, with basis "incl".  Only jobs whose output shows the period or
counts its days (targets, the report header, the dashboard with its target
cards) use ``FULL_PERIOD``, the trading years 2024 and 2025.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.filters import ALWAYS, DEFAULT_TZ, Filters
from tillsight.operators import (
    branches,
    breakdowns,
    checks,
    closing,
    dimensions,
    grouped,
    growth,
    history,
    orders,
    payments,
    people,
    products,
    targets,
    tax,
)
from tillsight.plans import dashboard, kpis, report, requests, settings
from tillsight.plans.scope import Scope
from tillsight.sources import clustered, ingest
from tillsight.sources.tables import PosTables
from tillsight.streaming import live
from tillsight.workspace import run_folder

FULL_PERIOD = Filters(date_from=date(2024, 1, 1), date_to=date(2026, 1, 1), today=date(2026, 1, 1))

ALL_SALES = Filters(*ALWAYS)

Opt = Filters | None


def scope(spark: SparkSession, folder: str, filters: Opt = None) -> Scope:
    return Scope(PosTables.from_folder(spark, folder), filters or ALL_SALES)


# -- filter model and look-ups ------------------------------------------------
def filter_orders(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return dimensions.filter_orders(scope(spark, folder, filters))


def filter_lines(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return dimensions.filter_lines(scope(spark, folder, filters))


def filter_options(spark: SparkSession, folder: str, companies: tuple[int, ...] = ()) -> DataFrame:
    return dimensions.filter_options(PosTables.from_folder(spark, folder), companies)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Written anew at every call, for reports outside this library; returns the written table."""
    path = run_folder(spark, "product-dimension")
    dimensions.product_dimension(PosTables.from_folder(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def cashier_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.cashier_dimension(PosTables.from_folder(spark, folder))


def order_enriched(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return dimensions.order_enriched(PosTables.from_folder(spark, folder), tz)


# -- headline figures -----------------------------------------------------------
def basis_metric(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.basis_metric(scope(spark, folder, filters))


def kpi_order_totals(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.kpi_order_totals(scope(spark, folder, filters))


def kpi_line_totals(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.kpi_line_totals(scope(spark, folder, filters))


def kpi_payment_split(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.kpi_payment_split(scope(spark, folder, filters))


def kpi_rates(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return people.kpi_rates(scope(spark, folder, filters))


def branch_lead_summary(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.branch_lead_summary(scope(spark, folder, filters))


def refund_discount_summary(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.refund_discount_summary(scope(spark, folder, filters))


def dine_takeaway(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.dine_takeaway(scope(spark, folder, filters))


# -- trends and peaks -----------------------------------------------------------
def sales_trend(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.sales_trend(scope(spark, folder, filters))


def sales_trend_chart_points(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.sales_trend_chart_points(scope(spark, folder, filters))


def peak_hours(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.peak_hours(scope(spark, folder, filters))


def peak_days(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.peak_days(scope(spark, folder, filters))


def peak_heatmap(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.peak_heatmap(scope(spark, folder, filters))


def heatmap_intensity(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return orders.heatmap_intensity(scope(spark, folder, filters))


# -- products and staff -------------------------------------------------------
def top_products(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return products.top_products(scope(spark, folder, filters))


def clustered_top_products(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    """``top_products`` over sales tables written in buckets of order ids, which join without a shuffle."""
    tables = clustered.cluster_sales(PosTables.from_folder(spark, folder), run_folder(spark, "clustered-sales"))
    return products.top_products(Scope(tables, filters or ALL_SALES))


def top_categories(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return products.top_categories(scope(spark, folder, filters))


def top_products_chart(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return products.top_products_chart(scope(spark, folder, filters))


def waiter_performance(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return people.waiter_performance(scope(spark, folder, filters))


def cashier_performance(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return people.cashier_performance(scope(spark, folder, filters))


def cashier_payment_breakdown(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return people.cashier_payment_breakdown(scope(spark, folder, filters))


def branch_comparison(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return branches.branch_comparison(scope(spark, folder, filters))


# -- refunds and discounts --------------------------------------------------------
def refund_by_cashier(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.refund_by(scope(spark, folder, filters), "cashier")


def refund_by_waiter(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.refund_by(scope(spark, folder, filters), "waiter")


def refund_by_product(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.refund_by(scope(spark, folder, filters), "product")


def refund_by_category(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.refund_by(scope(spark, folder, filters), "category")


def refund_by_branch(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.refund_by(scope(spark, folder, filters), "branch")


def refund_by_date(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.refund_by(scope(spark, folder, filters), "date")


def discount_by_cashier(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.discount_by(scope(spark, folder, filters), "cashier")


def discount_by_waiter(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.discount_by(scope(spark, folder, filters), "waiter")


def discount_by_product(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.discount_by(scope(spark, folder, filters), "product")


def discount_by_category(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.discount_by(scope(spark, folder, filters), "category")


def discount_by_branch(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.discount_by(scope(spark, folder, filters), "branch")


def discount_by_date(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return breakdowns.discount_by(scope(spark, folder, filters), "date")


# -- grouped report ---------------------------------------------------------------
def _grouped(spark: SparkSession, folder: str, filters: Opt, grouping: str) -> DataFrame:
    return grouped.grouped_report(scope(spark, folder, filters), grouping)


def grouped_by_day(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "day")


def grouped_by_week(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "week")


def grouped_by_month(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "month")


def grouped_by_year(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "year")


def grouped_by_hour(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "hour")


def grouped_by_weekday(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "weekday")


def grouped_by_product(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "product")


def grouped_by_category(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "category")


def grouped_by_cashier(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "cashier")


def grouped_by_waiter(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "waiter")


def grouped_by_branch(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "branch")


def grouped_by_session(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return _grouped(spark, folder, filters, "session")


def grouped_by_payment_method(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return payments.grouped_payment_method(scope(spark, folder, filters))


# -- payments ---------------------------------------------------------------------
def payment_methods(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return payments.payment_methods(scope(spark, folder, filters))


def payment_category_summary(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return payments.payment_category_summary(scope(spark, folder, filters))


def payment_by_branch(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return payments.payment_by(scope(spark, folder, filters), "branch")


def payment_by_cashier(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return payments.payment_by(scope(spark, folder, filters), "cashier")


def payment_by_date(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return payments.payment_by(scope(spark, folder, filters), "date")


def order_payment_names(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return payments.order_payment_names(scope(spark, folder, filters))


def payment_donut_slices(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return payments.payment_donut_slices(scope(spark, folder, filters))


# -- tax ----------------------------------------------------------------------------
def tax_summary(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return tax.tax_summary(scope(spark, folder, filters))


def tax_by_branch(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return tax.tax_by(scope(spark, folder, filters), "branch")


def tax_by_date(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return tax.tax_by(scope(spark, folder, filters), "date")


def tax_by_session(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return tax.tax_by(scope(spark, folder, filters), "session")


def tax_by_category(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return tax.tax_by_category(scope(spark, folder, filters))


# -- daily closing -----------------------------------------------------------------
def daily_closing(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return closing.daily_closing(scope(spark, folder, filters))


def closing_payments_pivot(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return closing.closing_payments_pivot(scope(spark, folder, filters))


def closing_discounts(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return closing.closing_discounts(scope(spark, folder, filters))


def closing_waiters(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return closing.closing_waiters(scope(spark, folder, filters))


def closing_payment_rows(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return closing.closing_payment_rows(scope(spark, folder, filters))


def closing_cashier_rows(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return people.closing_cashier_rows(scope(spark, folder, filters))


def closing_waiter_rows(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return people.closing_waiter_rows(scope(spark, folder, filters))


def raw_orders(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return closing.raw_orders(scope(spark, folder, filters))


# -- targets ------------------------------------------------------------------------
def target_summary(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return targets.target_summary(scope(spark, folder, filters or FULL_PERIOD))


def target_totals(spark: SparkSession, folder: str, grouping: str = "branch") -> DataFrame:
    return targets.target_totals(scope(spark, folder, FULL_PERIOD), grouping)


def target_progress(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return targets.target_progress(scope(spark, folder, filters))


# -- checks and longer views --------------------------------------------------------
def order_reconciliation(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return checks.order_reconciliation(scope(spark, folder, filters))


def session_cash_reconciliation(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return checks.session_cash_reconciliation(scope(spark, folder, filters))


def branch_monthly_growth(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return growth.branch_monthly_growth(scope(spark, folder, filters))


def product_pairs(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return growth.product_pairs(scope(spark, folder, filters))


def closing_restatement(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return history.closing_restatement(scope(spark, folder, filters))


def group_sales_in_one_currency(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return history.group_sales_in_one_currency(scope(spark, folder, filters))


def customer_retention(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return history.customer_retention(scope(spark, folder, filters))


def branch_sales_forecast(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return history.branch_sales_forecast(scope(spark, folder, filters))


def saved_request_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return requests.saved_request_kpis(scope(spark, folder))


# -- loads, live figures, incremental tables ----------------------------------------
# Live jobs resume from ``out_root`` when it is given; without it each call starts anew.
def ingest_orders_current(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_orders(spark, f"{folder.rstrip('/')}/pos_order.parquet", run_folder(spark, "ingest")).table


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_lines(PosTables.from_folder(spark, folder), run_folder(spark, "ingest")).table


def ingest_payments(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_payments(PosTables.from_folder(spark, folder), run_folder(spark, "ingest")).table


def stream_order_upsert(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.stream_order_upsert(spark, folder, out_root=out_root)


def stream_hourly_sales(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.stream_hourly_sales(spark, folder, out_root=out_root)


def stream_daily_sales(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.stream_daily_sales(spark, folder, out_root=out_root)


def stream_payment_mix(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.stream_payment_mix(spark, folder, out_root=out_root)


def daily_payment_cube(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.daily_payment_cube(spark, folder, out_root=out_root)


def stream_branch_hourly_sales(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.stream_branch_hourly_sales(spark, folder, out_root=out_root)


def hourly_sales_cube(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.hourly_sales_cube(spark, folder, out_root=out_root)


def daily_product_cube(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.daily_product_cube(spark, folder, out_root=out_root)


def hourly_line_cube(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    return live.hourly_line_cube(spark, folder, out_root=out_root)


# -- composition ------------------------------------------------------------------------
def kpi_bundle(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return kpis.kpi_bundle(scope(spark, folder, filters))


def kpi_long(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return kpis.kpi_long(scope(spark, folder, filters))


def section_totals(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    """The grouped-by-day table with its totals row."""
    return report.with_totals(grouped.grouped_report(scope(spark, folder, filters), "day"))


def report_metadata(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return report.report_metadata(scope(spark, folder, filters or FULL_PERIOD))


def report_export(spark: SparkSession, folder: str, filters: Opt = None, report_type: str = "management_summary") -> DataFrame:
    return report.export_report(scope(spark, folder, filters), run_folder(spark, "report"), report_type)


def report_export_daily_closing(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return report.export_closing_sheet(scope(spark, folder, filters), run_folder(spark, "closing-sheet"))


def printed_report(spark: SparkSession, folder: str, filters: Opt = None, report_type: str = "daily_closing") -> DataFrame:
    tables = scope(spark, folder, filters)
    return report.printed_report(tables, run_folder(spark, "printed-report"), report_type, dashboard.Settings.stored(tables.pos))


def settings_opening_filters(spark: SparkSession, folder: str, today: date | None = None) -> DataFrame:
    return settings.opening_view(PosTables.from_folder(spark, folder), today)


def dashboard_refresh(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return dashboard.dashboard_refresh(scope(spark, folder, filters or FULL_PERIOD), run_folder(spark, "dashboard"))


def quick_dashboard(spark: SparkSession, folder: str, filters: Opt = None, out_root: str | None = None) -> DataFrame:
    """The dashboard's sales panels from stored daily tables; the same ``out_root`` reads only what arrived since."""
    stored = live.stored_sums(spark, folder, out_root or run_folder(spark, "stored-sums"))
    return dashboard.sales_panels(Scope(PosTables.from_folder(spark, folder), filters or ALL_SALES, stored))


def dashboard_refresh_by_branch(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return dashboard.dashboard_by_branch(scope(spark, folder, filters), run_folder(spark, "branch-dashboards"))


def daily_closing_details(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return dashboard.daily_closing_details(scope(spark, folder, filters), run_folder(spark, "closing"))


def kpi_cards(spark: SparkSession, folder: str, filters: Opt = None) -> DataFrame:
    return kpis.kpi_cards(scope(spark, folder, filters))
