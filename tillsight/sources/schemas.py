"""Explicit schemas of the point-of-sale export tables.

Every reader in the library passes one of these to ``spark.read.schema``: no
schema inference at scan time, and a column that the export renames or drops
fails loudly instead of silently turning into nulls further down.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
QTY = DecimalType(12, 3)
PRICE = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POS_ORDER = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("date_order", TimestampNTZType()),
    ("state", StringType()),
    ("company_id", LongType()),
    ("config_id", LongType()),
    ("session_id", LongType()),
    ("user_id", LongType()),
    ("employee_id", LongType()),
    ("partner_id", LongType()),
    ("amount_total", MONEY),
    ("amount_tax", MONEY),
    ("amount_paid", MONEY),
    ("amount_return", MONEY),
    ("takeaway", BooleanType()),
    ("table_id", LongType()),
    ("note", StringType()),
    ("write_date", TimestampNTZType()),
)

POS_ORDER_LINE = _schema(
    ("id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("full_product_name", StringType()),
    ("qty", QTY),
    ("price_unit", PRICE),
    ("discount", PERCENT),
    ("price_subtotal", MONEY),
    ("price_subtotal_incl", MONEY),
)

POS_PAYMENT = _schema(
    ("id", LongType()),
    ("pos_order_id", LongType()),
    ("payment_method_id", LongType()),
    ("amount", MONEY),
    ("payment_date", TimestampNTZType()),
)

POS_SESSION = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("config_id", LongType()),
    ("user_id", LongType()),
    ("state", StringType()),
    ("start_at", TimestampNTZType()),
    ("stop_at", TimestampNTZType()),
    ("cash_register_balance_start", MONEY),
    ("cash_register_balance_end_real", MONEY),
)

RES_PARTNER = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("is_company", BooleanType()),
)

POS_CONFIG = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("company_id", LongType()),
)

POS_PAYMENT_METHOD = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("journal_id", LongType()),
    ("journal_type", StringType()),
    ("company_id", LongType()),
)

PRODUCT_PRODUCT = _schema(
    ("id", LongType()),
    ("product_tmpl_id", LongType()),
    ("default_code", StringType()),
    ("name", StringType()),
    ("categ_id", LongType()),
    ("list_price", PRICE),
    ("sale_ok", BooleanType()),
    ("active", BooleanType()),
)

PRODUCT_CATEGORY = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("complete_name", StringType()),
    ("parent_id", LongType()),
)

RES_USERS = _schema(
    ("id", LongType()),
    ("login", StringType()),
    ("partner_id", LongType()),
    ("company_id", LongType()),
)

HR_EMPLOYEE = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("company_id", LongType()),
    ("active", BooleanType()),
)

POS_SALES_TARGET = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("date_start", DateType()),
    ("date_end", DateType()),
    ("pos_config_id", LongType()),
    ("cashier_id", LongType()),
    ("waiter_id", LongType()),
    ("target_amount", MONEY),
    ("target_orders", IntegerType()),
    ("target_avg_order_value", MONEY),
    ("active", BooleanType()),
    ("company_id", LongType()),
    ("currency_id", LongType()),
)

RES_CURRENCY_RATE = _schema(
    ("id", LongType()),
    ("company_id", LongType()),
    ("currency_id", LongType()),
    ("rate_date", DateType()),
    ("rate", DecimalType(18, 6)),
)

POS_SETTING = _schema(("id", LongType()), ("key", StringType()), ("value", StringType()))

POS_REPORT_REQUEST = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("company_id", LongType()),
    ("date_start", DateType()),
    ("date_end", DateType()),
    ("order_state", StringType()),
    ("report_basis", StringType()),
)

POS_REPORT_REQUEST_CHOICE = _schema(
    ("id", LongType()),
    ("request_id", LongType()),
    ("pos_config_id", LongType()),
    ("cashier_id", LongType()),
    ("waiter_id", LongType()),
    ("product_category_id", LongType()),
    ("product_id", LongType()),
    ("payment_method_id", LongType()),
)

SCHEMAS: dict[str, StructType] = {
    "pos_order": POS_ORDER,
    "pos_order_line": POS_ORDER_LINE,
    "pos_payment": POS_PAYMENT,
    "pos_session": POS_SESSION,
    "res_partner": RES_PARTNER,
    "pos_config": POS_CONFIG,
    "pos_payment_method": POS_PAYMENT_METHOD,
    "product_product": PRODUCT_PRODUCT,
    "product_category": PRODUCT_CATEGORY,
    "res_users": RES_USERS,
    "hr_employee": HR_EMPLOYEE,
    "pos_sales_target": POS_SALES_TARGET,
    "res_currency_rate": RES_CURRENCY_RATE,
    "pos_setting": POS_SETTING,
    "pos_report_request": POS_REPORT_REQUEST,
    "pos_report_request_choice": POS_REPORT_REQUEST_CHOICE,
}

FACT_TABLES = ("pos_order", "pos_order_line", "pos_payment")
