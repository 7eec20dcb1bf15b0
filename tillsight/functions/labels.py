"""Display labels and classifications, as built-in column expressions.

Reports show names, not ids.  Each label has one fallback chain, used by every
report, so that a product or cashier reads the same everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_CASHIER = "No Cashier"
NO_WAITER = "No Waiter"
NO_BRANCH = "No Branch"
NO_SESSION = "No Session"
NO_CATEGORY = "No Category"
PRODUCT = "Product"

# Name fragments that mark a payment method as mobile money, and as a card or bank method.
MOBILE_TOKENS = ("mobile", "momo", "telebirr", "mpesa", "wallet")
BANK_TOKENS = ("card", "bank", "visa", "master")

PAYMENT_TYPES = ("cash", "bank", "mobile", "other")


def en_us_name(json_name: Column) -> Column:
    """Text under "en_US" of a JSON object column; null when absent or not an object."""
    return F.get_json_object(json_name, "$.en_US")


def product_label(json_name: Column, default_code: Column | None) -> Column:
    """"en_US" name, else the internal code, else 'Product'."""
    parts = [en_us_name(json_name)]
    if default_code is not None:
        parts.append(default_code)
    return F.coalesce(*parts, F.lit(PRODUCT))


def category_label(complete_name: Column, name: Column) -> Column:
    return F.coalesce(complete_name, name, F.lit(NO_CATEGORY))


def _contains_any(text: Column, tokens: tuple[str, ...]) -> Column:
    cond = None
    for token in tokens:
        c = text.contains(token)
        cond = c if cond is None else (cond | c)
    return cond


def payment_type(method_name: Column, journal_type: Column) -> Column:
    """cash / mobile / bank / other, tested in that order; case-insensitive."""
    lname = F.lower(F.coalesce(method_name, F.lit("")))
    jtype = F.coalesce(journal_type, F.lit(""))
    return (
        F.when((jtype == "cash") | lname.contains("cash"), F.lit("cash"))
        .when(_contains_any(lname, MOBILE_TOKENS), F.lit("mobile"))
        .when((jtype == "bank") | _contains_any(lname, BANK_TOKENS), F.lit("bank"))
        .otherwise(F.lit("other"))
    )
