"""The live dashboard payload and the daily closing bundle for one filter.

The filtered fact sets are written once to the run folder (``Scope.materialized``);
each dashboard section then runs as its own Spark job over those small tables
and is written as rows of ``(section, row)`` where ``row`` is one JSON record:
sections stay distributed however many rows they have, and a consumer groups
them by section.  Measured at 150,000 orders this beats one union-of-everything
job and a persisted (cached) scope.  Settings switch the
waiter, cashier and target parts on or off, like the dashboard's own
settings do; the refresh interval is clamped to at least 30 seconds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.filters import DEFAULT_TZ, Filters
from tillsight.operators import branches, breakdowns, closing, grouped, orders, payments, people, products, targets, tax
from tillsight.plans.kpis import kpi_bundle
from tillsight.plans.scope import Scope
from tillsight.plans.settings import opening_view
from tillsight.sources.tables import PosTables


# Section jobs submitted at the same time.
CONCURRENT_SECTIONS = 6


@dataclass(frozen=True)
class Settings:
    date_range: str = "today"
    branch: int = 0
    timezone: str = DEFAULT_TZ
    refresh_seconds: int = 60
    enable_waiter_analytics: bool = True
    enable_cashier_analytics: bool = True
    enable_target_cards: bool = True

    @property
    def refresh_interval(self) -> int:
        """Seconds between refreshes; never below 30."""
        return max(int(self.refresh_seconds or 60), 30)

    @property
    def trigger(self) -> dict:
        """Structured Streaming trigger for live queries refreshed at this interval."""
        return {"processingTime": f"{self.refresh_interval} seconds"}

    def opening_filters(self, today: date | None = None) -> Filters:
        """What the dashboard shows before anyone chooses: the default period, branch and zone."""
        return Filters.build(date_range=self.date_range, pos_config_id=self.branch, timezone=self.timezone, today=today)

    @classmethod
    def stored(cls, pos: PosTables) -> "Settings":
        """The settings in the table of stored ones, which come as one row."""
        row = opening_view(pos).first()
        return cls(
            row.date_range, *(row.pos_config_ids or [0]), row.timezone, row.auto_refresh_interval,
            row.enable_waiter_analytics, row.enable_cashier_analytics, row.enable_target_cards,
        )

    @classmethod
    def from_params(cls, params: dict[str, str]) -> "Settings":
        """Typed settings from stored key/value text; missing keys keep their defaults."""

        def flag(key: str, default: bool) -> bool:
            v = params.get(key)
            return default if v is None else str(v) == "True"

        return cls(
            date_range=params.get("default_date_range") or "today",
            branch=int(params.get("default_pos_config_id") or 0),
            timezone=params.get("default_report_timezone") or DEFAULT_TZ,
            refresh_seconds=int(params.get("auto_refresh_interval") or 60),
            enable_waiter_analytics=flag("enable_waiter_analytics", True),
            enable_cashier_analytics=flag("enable_cashier_analytics", True),
            enable_target_cards=flag("enable_target_cards", True),
        )


def dashboard_sections(scope: Scope, settings: Settings = Settings()) -> dict[str, Callable[[], DataFrame]]:
    """What makes the dashboard's tables, by name; ``breakdowns`` holds the refund and discount tables, which its rows name."""
    s = {
        "kpis": lambda: kpi_bundle(scope, waiters=settings.enable_waiter_analytics, cashiers=settings.enable_cashier_analytics),
        "sales_trend": lambda: orders.sales_trend(scope),
        "top_products": lambda: products.top_products(scope),
        "top_categories": lambda: products.top_categories(scope),
        "peak_hours": lambda: orders.peak_hours(scope),
        "peak_days": lambda: orders.peak_days(scope),
        "peak_hour_day_heatmap": lambda: orders.peak_heatmap(scope),
        "payment_methods": lambda: payments.payment_methods(scope),
        "payment_category_summary": lambda: payments.payment_category_summary(scope),
        "payment_by_branch": lambda: payments.payment_by(scope, "branch"),
        "payment_by_date": lambda: payments.payment_by(scope, "date"),
        "breakdowns": lambda: breakdowns.all_breakdowns(scope),
        "refund_discount_summary": lambda: orders.refund_discount_summary(scope),
        "tax_summary": lambda: tax.tax_summary(scope),
        "grouped_report": lambda: grouped.grouped_report(scope),
        "daily_closing": lambda: closing.daily_closing(scope),
        "dine_takeaway": lambda: orders.dine_takeaway(scope),
    }
    if not scope.by:
        s["branch_comparison"] = lambda: branches.branch_comparison(scope)
    if settings.enable_waiter_analytics:
        s["waiter_performance"] = lambda: people.waiter_performance(scope)
    if settings.enable_cashier_analytics:
        s["cashier_performance"] = lambda: people.cashier_performance(scope)
        s["payment_by_cashier"] = lambda: payments.payment_by(scope, "cashier")
    if settings.enable_target_cards:
        s["target_summary"] = lambda: targets.target_summary(scope)
    if scope.f.include_raw_orders:
        s["raw_orders"] = lambda: closing.raw_orders(scope)
    return s


def as_json_rows(name: str, df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(section, row) for every row of a section, the row as JSON; columns ``by`` stay."""
    section = F.col("section") if "section" in df.columns else F.lit(name).alias("section")
    return df.select(*by, section, F.to_json(F.struct(*[c for c in df.columns if c not in (*by, "section")])).alias("row"))


def _written_sections(scope: Scope, run: str, settings: Settings) -> DataFrame:
    """All sections of the dashboard as JSON rows, written below ``run``."""
    sections = dashboard_sections(scope, settings)

    def write(name: str) -> str:
        path = f"{run}/{name}"
        as_json_rows(name, sections[name](), scope.by).write.mode("errorifexists").parquet(path)
        return path

    # Sections are small jobs: several are planned and run at once so that they share the executors.
    with ThreadPoolExecutor(max_workers=CONCURRENT_SECTIONS) as pool:
        paths = list(pool.map(write, sections))
    return scope.pos.spark.read.parquet(*paths)


def dashboard_refresh(scope: Scope, out_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Write the whole dashboard payload for the scope's filter below ``out_dir``; return it."""
    run = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}"
    return _written_sections(scope.materialized(f"{run}/_facts").with_sums(f"{run}/_sums"), run, settings)


#: Sections that stored daily tables can answer.
SALES_PANELS = ("sales_trend", "top_products", "top_categories", "peak_hours", "peak_days", "peak_hour_day_heatmap", "grouped_report")


def sales_panels(scope: Scope) -> DataFrame:
    """The dashboard's sales panels as (section, JSON row), for a scope with stored daily tables: some thousand rows to read."""
    sections = dashboard_sections(scope)
    return reduce(DataFrame.unionByName, [as_json_rows(name, sections[name]()) for name in SALES_PANELS])


#: Columns of a branch's row that are lists taken from its sections: section, fields, and their order.
BRANCH_LISTS = {
    "sales_trend": ("label string, net_sales double, order_count bigint", "label"),
    "top_products": ("product_id bigint, quantity_sold double, net_sales double", "-net_sales, -quantity_sold, product_id"),
    "peak_hours": ("hour int, sales_amount double, order_count bigint", "-sales_amount, -order_count, hour"),
    "payment_methods": ("payment_method_id bigint, amount double, order_count bigint", "-amount, payment_method_id"),
}
BRANCH_FIGURES = ("total_sales", "total_orders", "average_order_value", "total_refunds", "total_tax", "total_quantity_sold", "total_discounts")


def _in_order(rows: Column, keys: list[str]) -> Column:
    """A list of structs sorted by some of their fields, those with a minus from the greatest down."""

    def with_place(row: Column) -> Column:
        return F.struct(*[(-row[key[1:]] if key.startswith("-") else row[key]).alias(f"key{i}") for i, key in enumerate(keys)], row.alias("row"))

    return F.transform(F.array_sort(F.transform(rows, with_place)), lambda placed: placed["row"])


def dashboard_by_branch(scope: Scope, out_dir: str, settings: Settings = Settings()) -> DataFrame:
    """The dashboard of every branch on its own: one row per branch, also without orders.

    Each section is computed once with the branch as a further key, so the number of jobs doesn't depend on the
    number of branches.  Some figures and lists are columns; ``payload`` holds all sections as one JSON object of
    lists.  Orders without a branch belong to no row.
    """
    run = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}"
    rows = _written_sections(scope.materialized(f"{run}/_facts").with_sums(f"{run}/_sums").for_each_branch(), run, settings)
    # A branch's sections are short: rankings are cut, and the others have a row per day or till session.
    place = F.coalesce(F.get_json_object("row", "$.rank").cast("int"), F.lit(0))
    lists = rows.groupBy("of_branch", "section").agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "row"))).alias("rows"))
    text = F.concat(F.lit("["), F.array_join(F.col("rows")["row"], ","), F.lit("]"))
    named = lists.groupBy("of_branch").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("section", text.alias("list"))))).alias("sections"))
    listed = F.transform(F.map_entries("sections"), lambda s: F.concat(F.lit('"'), s["key"], F.lit('":'), s["value"]))
    payload = F.concat(F.lit("{"), F.array_join(listed, ","), F.lit("}"))

    names = scope.pos.raw("pos_config").select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    out = names.join(named, F.col("branch_id") == F.col("of_branch"), "left")

    def columns(section: str, fields: str) -> Column:
        return F.from_json(F.coalesce(F.col("sections")[section], F.lit("[]")), f"array<struct<{', '.join(f.strip().replace(' ', ':') for f in fields.split(','))}>>")

    kpis = columns("kpis", ", ".join(f"{name} {'bigint' if name == 'total_orders' else 'double'}" for name in BRANCH_FIGURES))
    out = out.withColumn("kpis", F.get(kpis, F.lit(0)))
    figures = [F.coalesce(F.col("kpis")[name], F.lit(0)).alias(name) for name in BRANCH_FIGURES]
    tables = [_in_order(columns(name, fields), order.split(", ")).alias(name) for name, (fields, order) in BRANCH_LISTS.items()]
    return out.select("branch_id", "branch_name", *figures, *tables, F.coalesce(payload, F.lit("{}")).alias("payload"))


def write_sections(sections: dict[str, DataFrame], out_dir: str) -> list[tuple[str, str]]:
    """Write each section to its own parquet folder below ``out_dir`` (a new folder per call)."""
    run = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}"
    written = []
    for name, df in sections.items():
        path = f"{run}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, path))
    return written


def daily_closing_details(scope: Scope, out_dir: str) -> DataFrame:
    """Closing summary, payment rows by branch and session, cashier and waiter rankings, raw orders.

    Each part is written to its own folder; the result lists the parts with
    their row counts.
    """
    scope = scope.materialized(f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}/_facts")
    parts = {
        "daily_closing": closing.daily_closing(scope),
        "payment_rows": closing.closing_payment_rows(scope),
        "cashier_rows": people.closing_cashier_rows(scope),
        "waiter_rows": people.closing_waiter_rows(scope),
        "raw_orders": closing.raw_orders(scope),
    }
    spark = scope.pos.spark
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in write_sections(parts, out_dir)]
    return spark.createDataFrame(rows, "section string, path string, rows bigint")
