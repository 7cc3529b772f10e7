"""Column expressions on hand-picked values, odd ones included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    first_integer,
    has_uuid_shape,
    is_canonical_uuid,
    is_still_available,
    normalize_text,
    parse_date,
    parse_mixed_date,
    parse_price,
    phone_is_valid,
    strip_leading_marks,
    weight_class,
    weights_to_kg,
    weights_to_kg_legacy,
)


def values(spark, fn, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


WEIGHTS = ["250g", "250ml", "250g .", "6 x 125g", "1.6kg", "2 x 1.5kg", "16oz", "500G", "12",
           "3lb", "1 box", "heavy", None, "NULL", "77g ."]


def test_weights_read_the_unit_after_the_number(spark):
    got = values(spark, weights_to_kg, WEIGHTS)
    assert got == [0.25, 0.25, 0.25, 0.75, 1.6, 3.0, 0.45359, 0.5, 12.0, None, None, None,
                   None, None, 0.077]


def test_legacy_weights_divide_whenever_g_or_ml_appears(spark):
    got = values(spark, weights_to_kg_legacy, WEIGHTS)
    assert got == [0.25, 0.25, 0.25, 0.75, 0.0016, 0.003, 16.0, 500.0, 12.0, 3.0, None, None,
                   None, None, 0.077]


def test_weight_class_boundaries(spark):
    got = values(spark, weight_class, [1.99999, 2.0, 39.9, 40.0, 139.99, 140.0, None], "double")
    assert got == ["Light", "Mid_Sized", "Mid_Sized", "Heavy", "Heavy", "Truck_Required",
                   "Unknown"]


def test_prices(spark):
    got = values(spark, parse_price, ["£ 9.99", "£0.125", "9.99", "£1,200.50", "12d", None,
                                      "NULL", "£0.135", "-£3.5", "£12.999"])
    assert got == [9.99, 0.12, 9.99, None, None, None, None, 0.14, -3.5, 13.0]


def test_availability_flag_is_never_null(spark):
    got = values(spark, is_still_available, ["Still_avaliable", "Still_available", "Removed",
                                             None, "NULL", " Still_avaliable"])
    assert got == [True, False, False, False, False, False]


def test_product_names(spark):
    # Made-up names with odd white space, for the test.
    got = values(spark, normalize_text, ["  Mini PAINT\t", " Éclair Box ", None,
                                         "a  b", "\x1fX\n"])
    assert got == ["mini paint", "éclair box", None, "a  b", "x"]
    twice = values(spark, lambda c: normalize_text(normalize_text(c)), ["  Mini PAINT\t"])
    assert twice == ["mini paint"]


UUID = "123e4567-e89b-42d3-a456-426614174000"


def test_uuid_rules(spark):
    cases = [UUID, UUID.upper(), UUID.replace("-42d3-", "-12d3-"),
             UUID.replace("-a456-", "-c456-"), UUID.replace("-", ""), None, "NULL",
             UUID + "\n", " " + UUID, "{" + UUID + "}"]
    assert values(spark, is_canonical_uuid, cases) == [True, False, False, False, False, None,
                                                       False, False, False, False]
    assert values(spark, has_uuid_shape, cases) == [True, True, True, True, False, None,
                                                    False, False, False, False]


def test_uuid_version_parameter(spark):
    v1 = UUID.replace("-42d3-", "-12d3-")
    assert values(spark, lambda c: is_canonical_uuid(c, 1), [v1, UUID]) == [True, False]
    with pytest.raises(ValueError):
        is_canonical_uuid(F.col("v"), 16)


def test_mixed_dates(spark):
    d = datetime.date(2004, 3, 9)
    cases = ["2004-03-09", "2004/03/09", "2004 March 09", "March 2004 09", "03/09/2004",
             "25/03/2004", "2004-02-30", "K3J9QW1Z0P", "9 Mar 2004", "2004-03-09 10:11:12",
             "2004-03-09T1:2:3", None, "NULL", "2004-03-09 ", "March 9, 2004", "20040309"]
    assert values(spark, parse_mixed_date, cases) == [
        d, d, d, d, d, datetime.date(2004, 3, 25), None, None, d, d, d, None, None, None, d, d]


def test_uniform_dates(spark):
    got = values(spark, parse_date, ["2004-03-09", "2004-3-9", "2004 March 09", None, "NULL"])
    assert got == [datetime.date(2004, 3, 9), datetime.date(2004, 3, 9), None, None, None]


def test_card_marks(spark):
    got = values(spark, strip_leading_marks, ["???4000", "40?00", "???", None, "4000"])
    assert got == ["4000", "40?00", "", None, "4000"]


def test_first_integer(spark):
    got = values(spark, first_integer, ["Q41", "4k2", "J78", "78e3", "none", None, "NULL", "3n9"])
    assert got == [41, 4, 78, 78, None, None, None, 3]


PHONES = [
    ("GB", "+44(0)20 7946 0123", True), ("GB", "+44 20 7946 0123", True),
    ("GB", "(020) 7946 0123", True), ("GB", "02079460123", True),
    ("GB", "020-7946-0123", False), ("GB", "02079460123x5", False),
    ("GB", "02079460123\n", False),
    ("DE", "+49(0)30 123456", True), ("DE", "1234567", True), ("DE", "123456.7", True),
    ("DE", "030 123456abc", True), ("DE", "123456", False), ("DE", "030.123456", False),
    ("DE", "-" * 60, False),
    ("US", "212-555-0100", True), ("US", "(212)555-0100x123", True), ("US", "2125550100", True),
    ("US", "+1-212-555-0100", False), ("US", "212.555.0100", False),
    ("US", "001-212-555-0100", False),
    ("FR", "anything at all", True), (None, "x", True), ("GB", None, None),
]


def test_phone_rules(spark):
    # Made-up phone numbers, for the test.
    df = spark.createDataFrame([(c, p) for c, p, _ in PHONES], "cc string, phone string")
    got = [r[0] for r in df.select(phone_is_valid(F.col("phone"), F.col("cc"))).collect()]
    assert got == [ok for _, _, ok in PHONES]


def test_phone_rule_on_many_hyphens_is_fast(spark):
    df = spark.createDataFrame([("DE", "-" * 5000 + "x")], "cc string, phone string")
    assert df.select(phone_is_valid(F.col("phone"), F.col("cc"))).first()[0] is False


def test_dates_keep_to_their_widths(spark):
    values = ["2004-3-9", "2004-003-09", "+12004-3-9", "2004-03-09", "2004 March 9", "20040309"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [str(r[0]) for r in df.select(parse_mixed_date(F.col("v"))).collect()]
    assert got == ["2004-03-09", "None", "None", "2004-03-09", "2004-03-09", "2004-03-09"]


def test_units_beyond_ascii_are_unknown(spark):
    df = spark.createDataFrame([("12µg",), ("5кг",), ("5 kg",)], "v string")
    assert [r[0] for r in df.select(weights_to_kg(F.col("v"))).collect()] == [None, None, 5.0]
