"""Reports computed for many groups at once equal the same reports computed one by one."""

import json

import pytest

from helpers import data_dir, norm, same_rows
from tillsight.catalog import ALL_SALES
from tillsight.operators import breakdowns
from tillsight.plans.dashboard import BRANCH_FIGURES, Settings, dashboard_by_branch, dashboard_refresh, dashboard_sections
from tillsight.plans.scope import Scope
from tillsight.sources.tables import PosTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_breakdowns_in_one_pass_equal_single_ones(spark, folder):
    scope = Scope(PosTables.from_folder(spark, data_dir(folder)), ALL_SALES)
    together = breakdowns.all_breakdowns(scope).collect()
    for kind in breakdowns.BREAKDOWNS:
        for table, single in (("refund", breakdowns.refund_by), ("discount", breakdowns.discount_by)):
            alone = single(scope, kind)
            own = [tuple(row[c] for c in alone.columns) for row in together if row.section == f"{table}_by_{kind}"]
            ok, diff, a, b = same_rows(own, alone.collect())
            assert ok and b, (table, kind, a, b, diff)


def as_sections(rows):
    out = {}
    for row in rows:
        out.setdefault(row.section, []).append(json.loads(row.row))
    return out


def test_dashboards_of_all_branches_equal_single_ones(spark, tmp_path):
    tables = PosTables.from_folder(spark, data_dir("sf0.001"))
    orders = tables.raw("pos_order").where("config_id is null or config_id <> 4")  # branch 4 sells nothing here
    tables.rows["pos_order"] = orders
    found = {row.branch_id: row for row in dashboard_by_branch(Scope(tables, ALL_SALES), str(tmp_path)).collect()}
    assert sorted(found) == sorted(row.id for row in tables.raw("pos_config").collect())
    for branch in sorted(found, key=lambda i: -found[i].total_orders)[:2]:
        alone = as_sections(dashboard_refresh(Scope(tables, ALL_SALES.with_(branches=(branch,))), str(tmp_path)).collect())
        alone.pop("branch_comparison")
        payload = json.loads(found[branch].payload)
        assert payload.keys() == alone.keys()
        for name, rows in alone.items():
            ok, diff, a, b = same_rows(payload[name], rows)
            assert ok, (name, a, b, diff)
        assert [found[branch][name] for name in BRANCH_FIGURES] == [alone["kpis"][0][name] for name in BRANCH_FIGURES]
        assert [row.asDict() for row in found[branch].peak_hours] == [{k: row[k] for k in ("hour", "sales_amount", "order_count")} for row in alone["peak_hours"]]
        best = sorted(alone["payment_methods"], key=lambda row: (-row["amount"], row["payment_method_id"]))
        assert [row.payment_method_id for row in found[branch].payment_methods] == [row["payment_method_id"] for row in best]
        assert norm(found[branch].top_products[0].net_sales) == norm(max(row["net_sales"] for row in alone["top_products"]))
    idle = found[4]
    assert [idle[name] for name in BRANCH_FIGURES] == [0] * len(BRANCH_FIGURES)
    assert idle.sales_trend == idle.top_products == idle.peak_hours == idle.payment_methods == []


def test_settings_leave_out_parts_of_branch_dashboards(spark, tmp_path):
    tables = PosTables.from_folder(spark, data_dir("sf0.001"))
    hidden = Settings(enable_waiter_analytics=False, enable_cashier_analytics=False, enable_target_cards=False)
    row = dashboard_by_branch(Scope(tables, ALL_SALES), str(tmp_path), hidden).where("branch_id = 1").first()
    assert not {"waiter_performance", "cashier_performance", "payment_by_cashier", "target_summary"} & json.loads(row.payload).keys()


#: Filters for sections that share sums of the facts, which differ by basis and by which lines count.
SHARED = {"all": ALL_SALES, "quantities by waiter": ALL_SALES.with_(basis="qty", grouping="waiter"), "without tax, some categories": ALL_SALES.with_(basis="excl", categories=(14, 15, 21))}


@pytest.mark.parametrize("filters", SHARED.values(), ids=SHARED)
def test_sections_share_sums_of_the_lines(spark, tmp_path, filters):
    facts = Scope(PosTables.from_folder(spark, data_dir("sf0.001")), filters).materialized(f"{tmp_path}/facts")
    alone, shared = dashboard_sections(facts), dashboard_sections(facts.with_sums(f"{tmp_path}/sums"))
    reading = {name for name, section in shared.items() if any("/all_lines/" in path for path in section().inputFiles())}
    assert reading == {"breakdowns"}
    for name in ("kpis", "top_products", "top_categories", "grouped_report", "daily_closing", "refund_discount_summary", "branch_comparison", "waiter_performance", "cashier_performance", "payment_by_branch"):
        found, expected = shared[name](), alone[name]()
        assert found.dtypes == expected.dtypes, name
        ok, diff, a, b = same_rows(found.collect(), expected.collect())
        assert ok and b, (name, a, b, diff)
