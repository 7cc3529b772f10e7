"""Per-country phone number rules, with Unicode digits and white space ((?U))."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GB, the whole value: 10 or 11 digits; or one of three beginnings, then two groups of 3 or
# 4 digits. One white-space character may stand before each part.
GB_BEGINNINGS = (r"\+44\s?\(0\)\s?\d{2,4}", r"\+44\s?\d{2,5}", r"\(?\d{2,5}\)?")
GB_PHONE = rf"(?U)\A(?:\d{{10,11}}|(?:{'|'.join(GB_BEGINNINGS)})(?:\s?\d{{3,4}}){{2}})\z"
# DE must match at the start: six or more of digit, space, hyphen, en dash, plus,
# slash and brackets, then an optional separator (space . - en dash /) and a digit.
DE_PHONE = r"(?U)\A[\d \-–+/()]{6,}[ .\-–/]?\d"
# US must match at the start: three digits in optional brackets, optional hyphen,
# spaces, three digits, optional hyphen, spaces, optional hyphen, four digits.
US_PHONE = r"(?U)\A\(?\d{3}\)?-? *\d{3}-? *-?\d{4}"

PHONE_RULES = {"GB": GB_PHONE, "DE": DE_PHONE, "US": US_PHONE}


def phone_is_valid(phone: Column, country_code: Column) -> Column:
    """True when the phone fits its country's rule; countries without a rule pass.

    Null for a null phone.
    """
    result = F.when(phone.isNull(), F.lit(None).cast("boolean"))
    for code, pattern in PHONE_RULES.items():
        result = result.when(country_code == code, phone.rlike(pattern))
    return result.otherwise(F.lit(True))
