"""Plain-SQL statements of what report queries return, for checking them.

Each ``<query>.sql`` file beside a query's code states the query's result in
DuckDB SQL over the raw tables (registered as views under their own names).
Files that build on the shared filtered fact sets continue the CTE list of
``plans/scope.sql``; files containing the marker ``-- standalone`` are used
as they are.  Parameters are written ``${d0}``, ``${d1}``, ``${tz}``, ``${today}`` and
``${grouping}``; ``${states}``, ``${order_filter}``, ``${line_filter}`` and
``${summary_payment_filter}`` carry the rest of the filter model.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template

from tillsight.filters import Filters

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql") if p.stem != "scope"}


def available() -> list[str]:
    return sorted(_index())


def result_sql(name: str, f: Filters) -> str:
    body = _index()[name].read_text()
    if "-- standalone" not in body:
        body = (_ROOT / "plans" / "scope.sql").read_text() + body
    params = {
        "d0": f.date_from.isoformat(),
        "d1": f.date_to.isoformat(),
        "tz": f.tz,
        "today": f.as_of.isoformat(),
        "grouping": f.grouping,
        **filter_predicates(f),
    }
    return Template(body).substitute(params)


def _ids(values) -> str:
    return ", ".join(str(int(v)) for v in values)


def filter_predicates(f: Filters) -> dict[str, str]:
    """The filter model as SQL predicates on current orders, lines and payment rows."""
    order = ["TRUE"]
    for ids, col in ((f.companies, "company_id"), (f.branches, "config_id"), (f.cashiers, "user_id"), (f.waiters, "employee_id")):
        if ids:
            order.append(f"{col} IN ({_ids(ids)})")
    if f.products:
        order.append(f"id IN (SELECT order_id FROM pos_order_line WHERE product_id IN ({_ids(f.products)}))")
    if f.categories:
        order.append(
            "id IN (SELECT ol.order_id FROM pos_order_line ol JOIN product_product pp ON pp.id = ol.product_id "
            f"WHERE pp.categ_id IN ({_ids(f.categories)}))"
        )
    if f.methods:
        order.append(f"id IN (SELECT pos_order_id FROM pos_payment WHERE payment_method_id IN ({_ids(f.methods)}))")
    line = ["TRUE"]
    if f.products:
        line.append(f"prod.product_id IN ({_ids(f.products)})")
    if f.categories:
        line.append(f"prod.category_id IN ({_ids(f.categories)})")
    summary = f"payment_method_id IN ({_ids(f.methods)})" if f.methods else "TRUE"
    return {
        "states": ", ".join(f"'{s}'" for s in f.states),
        "order_filter": " AND ".join(order),
        "line_filter": " AND ".join(line),
        "summary_payment_filter": summary,
    }
