"""Single rules on a few hand-made rows (all names, amounts and ids are made up for the test)."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from tillsight.functions import labels, timeparts
from tillsight.operators import  orders, payments, products

T = datetime


def order(id_, when, state, wd, total, tax="0.00", config=1, user=2, emp=1, session=7, takeaway=False):
    return (id_, f"ORD/{id_}", when, state, 1, config, session, user, emp, None, D(total), D(tax), D(total), D("0.00"), takeaway, None, None, wd)


ROWS = {
    "pos_order": [
        # local 2025-01-01 00:30 (UTC+3): the sale crosses midnight into the new year
        order(1, T(2024, 12, 31, 21, 30), "draft", T(2024, 12, 31, 21, 31), "10.00"),
        order(1, T(2024, 12, 31, 21, 30), "paid", T(2024, 12, 31, 21, 40), "19.80", "1.80"),
        # paid, later cancelled: counts nowhere
        order(2, T(2025, 1, 2, 9, 0), "paid", T(2025, 1, 2, 9, 5), "50.00"),
        order(2, T(2025, 1, 2, 9, 0), "cancel", T(2025, 1, 3, 9, 5), "50.00"),
        # re-sent copy; no branch, cashier or waiter
        order(3, T(2025, 1, 2, 10, 0), "done", T(2025, 1, 2, 10, 1), "5.00", config=None, user=None, emp=None, session=None),
        order(3, T(2025, 1, 2, 10, 0), "done", T(2025, 1, 2, 10, 1), "5.00", config=None, user=None, emp=None, session=None),
        # refund order
        order(4, T(2025, 1, 2, 11, 0), "paid", T(2025, 1, 2, 11, 1), "-8.00", "-0.80", config=3, takeaway=None),
    ],
    "pos_order_line": [
        (10, 1, 100, "Tea", D("2.000"), D("10.00"), D("10.00"), D("18.00"), D("19.80")),
        (10, 1, 100, "Tea", D("2.000"), D("10.00"), D("10.00"), D("18.00"), D("19.80")),
        (11, 1, 999, "unknown product", D("1.000"), D("5.00"), D("0.00"), D("5.00"), D("5.00")),
        (12, 4, 101, "Cake", D("-1.000"), D("8.00"), D("0.00"), D("-8.00"), D("-8.00")),
        (13, 3, 100, None, D("0.500"), D("10.00"), D("0.00"), D("5.00"), D("5.00")),
    ],
    "pos_payment": [
        (20, 1, 2, D("9.80"), T(2024, 12, 31, 21, 40)),
        (20, 1, 2, D("9.80"), T(2024, 12, 31, 21, 40)),
        (21, 1, 1, D("10.00"), T(2024, 12, 31, 21, 40)),
        (22, 4, 1, D("-8.00"), T(2025, 1, 2, 11, 1)),
        (23, 3, 3, D("5.00"), T(2025, 1, 2, 10, 1)),
    ],
    "pos_config": [(1, "Main", 1), (2, "Airport Kiosk", 1), (3, "Airport Kiosk", 2)],
    "pos_payment_method": [
        (1, "Cash", 10, "cash", None),
        (2, "Mobile Card", 11, "bank", None),
        (3, "Voucher", None, None, None),
    ],
    "product_product": [
        (100, 100, "SKU-100", '{"en_US": "Tea", "am_ET": "x"}', 5, D("10.00"), True, True),
        (101, 101, "SKU-101", None, None, D("8.00"), True, True),
    ],
    "product_category": [(5, "Drinks", "All / Drinks", None)],
    "res_users": [(2, "cashier.two", 200, 1)],
    "res_partner": [(200, "Two Person", None, None, False)],
    "hr_employee": [(1, "Waiter One", 1, True)],
    "pos_session": [(7, "S/7", 1, 2, "closed", T(2024, 12, 31, 5, 0), T(2025, 1, 2, 20, 0), D("100.00"), None)],
    "pos_sales_target": [(1, "Jan", date(2025, 1, 1), date(2025, 1, 31), None, None, None, D("100.00"), 10, D("0.00"), True, 1, 1)],
}


def test_iso_week_and_weekday(spark):
    df = spark.createDataFrame([(date(2026, 12, 31),), (date(2021, 1, 3),), (date(2024, 12, 30),)], "d date")
    got = df.select(timeparts.iso_week_label(F.col("d")).alias("w"), timeparts.iso_weekday(F.col("d")).alias("n")).collect()
    assert [(r.w, r.n) for r in got] == [("2026-53", 4), ("2020-53", 7), ("2025-01", 1)]


def test_payment_type_order(spark):
    df = spark.createDataFrame(
        [("Mobile Card", "bank"), (" MoMo Pay ", "bank"), ("cash drawer (USD)", "general"), ("Gift card", None), ("Customer Account", "general")],
        "name string, jt string",
    )
    got = [r.t for r in df.select(labels.payment_type(F.col("name"), F.col("jt")).alias("t")).collect()]
    assert got == ["mobile", "mobile", "cash", "bank", "other"]


def test_saved_requests_are_normalised(spark):
    from tillsight.plans.requests import normalize_requests

    # Made-up saved filter requests in the loose shapes a form sends.
    rows = [
        (1, "[1, 0, 2]", None, '["done", "cancel"]', "Mars/Base", None),
        (2, None, 7, None, "Europe/Berlin", "excl"),
        (3, "5", None, '["cancel"]', None, None),
    ]
    df = spark.createDataFrame(rows, "request_id int, pos_config_ids string, cashier_id bigint, order_state string, timezone string, report_basis string")
    got = {r.request_id: r for r in normalize_requests(df).collect()}
    assert got[1].branches == [1, 2] and got[1].tz == "Africa/Addis_Ababa" and got[1].states == ["done"]
    assert got[2].cashiers == [7] and got[2].tz == "Europe/Berlin" and got[2].basis == "excl" and got[2].branches == []
    assert got[3].branches == [5] and got[3].states == ["paid", "done", "invoiced"]
