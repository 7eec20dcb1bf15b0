"""Saved requests against single reports, and forecasts against the plain mean."""

import math

import pytest

from helpers import data_dir, norm
from tillsight import catalog
from tillsight.plans.kpis import kpi_bundle


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_mean(spark, folder):
    rows = catalog.branch_sales_forecast(spark, data_dir(folder)).collect()
    assert len({(r.config_id, r.business_date) for r in rows}) == len(rows) == 56 * len({r.config_id for r in rows})
    assert all(math.isfinite(r.forecast_sales) for r in rows)
    last = max(r.business_date for r in rows if r.actual_sales is not None)
    sold = catalog.scope(spark, data_dir(folder)).orders.where(f"config_id is not null").groupBy("config_id", "local_date").agg({"amount_total": "sum"}).collect()
    first = min(r[1] for r in sold)
    means = {r.config_id: 0.0 for r in rows}
    for branch, day, sales in sold:
        if (last - day).days >= 28:
            means[branch] += float(sales) / ((last - first).days - 27)
    tested = [r for r in rows if r.actual_sales is not None]
    assert len(tested) == len(rows) / 2
    error = sum((r.forecast_sales - r.actual_sales) ** 2 for r in tested)
    assert error <= 1.05**2 * sum((means[r.config_id] - r.actual_sales) ** 2 for r in tested)
