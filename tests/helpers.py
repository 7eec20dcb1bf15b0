"""What tests of the reports share: the tables, their folders, and comparable result rows."""

import os

from pyspark.sql import Row

POS_TABLES = (
    "pos_order", "pos_order_line", "pos_payment", "pos_session", "res_partner", "pos_config",
    "pos_payment_method", "product_product", "product_category", "res_users", "hr_employee", "pos_sales_target",
    "res_currency_rate", "pos_setting", "pos_report_request", "pos_report_request_choice",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm(v):
    """Comparable form of a result value: nested rows/lists as tuples, doubles to 9 significant digits."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    return v


def same_rows(spark_rows, duck_rows):
    a = sorted((norm(r) for r in spark_rows), key=repr)
    b = sorted((norm(r) for r in duck_rows), key=repr)
    return a == b, [(x, y) for x, y in zip(a, b) if x != y][:3], len(a), len(b)
