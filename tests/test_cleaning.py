"""Source cleaners on small tables with odd rows."""

from __future__ import annotations

import datetime

from tests.rows import (
    CARDS, ORDERS, PRODUCTS, STORES, USERS, UUID_A, UUID_B, order, product, store, user)
from tillroll.operators.cleaners import (
    clean_cards, clean_orders, clean_products, clean_stores, clean_users)
from tillroll.plans.constraints import conform
from tillroll.schemas import DIM_STORE_DETAILS


def test_copies_under_different_labels_both_survive(spark):
    raw = spark.createDataFrame([order(1, 10), order(1, 10), order(1, 11)], ORDERS)
    assert clean_orders(raw).count() == 2


def test_order_nulls_only_in_dropped_columns_are_kept(spark):
    raw = spark.createDataFrame([order(1, 1, first_name=None, column_1="NULL"),
                                 order(2, 2, store="NULL"), order(3, 3, uuid=UUID_A.upper())],
                                ORDERS)
    assert [r.order_id for r in clean_orders(raw).collect()] == [1]


def test_uk_code_is_repaired_before_the_phone_rule(spark):
    raw = spark.createDataFrame([
        user(1, code="GBR", phone="02079460123"),
        user(2, code="GBR", phone="020-7946-0123", user_uuid=UUID_B),
    ], USERS)
    rows = clean_users(raw).collect()
    assert [(r.country_code, r.phone_number) for r in rows] == [("GB", "02079460123")]
    kept = clean_users(raw, keep_invalid_phone=True).collect()
    assert sorted((r.user_uuid, r.phone_number) for r in kept) == sorted(
        [(UUID_A, "02079460123"), (UUID_B, None)])
    assert rows[0].date_of_birth == datetime.date(1990, 1, 2)
    assert rows[0].join_date == datetime.date(2010, 3, 4)


def test_user_code_must_have_two_characters(spark):
    raw = spark.createDataFrame([user(1, country="France", code="FRA"),
                                 user(2, country="France", code="F1", user_uuid=UUID_B)], USERS)
    assert [r.country_code for r in clean_users(raw).collect()] == ["F1"]


def test_card_header_rows_fall_out_and_marked_copies_survive(spark):
    raw = spark.createDataFrame([
        ("card_number", "expiry_date", "card_provider", "date_payment_confirmed"),
        ("??4000123", "01/30", "VISA", "2020-01-01"),
        ("4000123", "01/30", "VISA", "2020-01-01"),
        ("NULL", "01/30", "VISA", "2020-01-01"),
    ], CARDS)
    assert sorted(r.card_number for r in clean_cards(raw).collect()) == ["4000123", "4000123"]


def test_web_store_may_miss_location_fields_only(spark):
    raw = spark.createDataFrame([
        store(0, "WEB-1", address=None, longitude="N/A", locality=None, latitude=None,
              store_type="Web Portal"),
        store(1, "ST-1", latitude=None),
        store(2, "ST-2", continent="eeEurope", staff_numbers="J78"),
        store(3, "ST-3", country="FR"),
    ], STORES)
    rows = {r.store_code: r for r in conform(clean_stores(raw), DIM_STORE_DETAILS).collect()}
    assert set(rows) == {"WEB-1", "ST-2"}
    assert rows["ST-2"].continent == "Europe" and rows["ST-2"].staff_numbers == 78
    assert rows["WEB-1"].longitude is None


def test_web_store_without_country_is_dropped(spark):
    raw = spark.createDataFrame([store(0, "WEB-1", address=None, latitude=None, country=None)],
                                STORES)
    assert clean_stores(raw).count() == 0


def test_products_keep_bad_prices_and_dates_but_not_bad_weights(spark):
    raw = spark.createDataFrame([
        product(0, "P-1", price="12d"),
        product(1, "P-2", date_added="2004 March 09"),
        product(2, "P-3", weight="heavy"),
        product(3, "P-4", uuid=UUID_A.upper()),
        product(4, "P-5", uuid="123e4567-e89b"),
    ], PRODUCTS)
    rows = {r.product_code: r for r in clean_products(raw).collect()}
    assert set(rows) == {"P-1", "P-2", "P-4"}
    assert rows["P-1"].product_price_pounds is None
    assert rows["P-2"].date_added is None
    assert rows["P-4"].uuid == UUID_A
    assert rows["P-4"].still_available is True and rows["P-4"].weight_class == "Light"


def test_type_check_flags_overflow_and_long_text(spark):
    from tillroll.plans.constraints import conform, type_check_counts
    from tillroll.schemas import ORDERS_TABLE
    raw = spark.createDataFrame([order(1, 1, qty=40000), order(2, 2, card_number="4" * 20),
                                 order(3, 3, qty=-32768), order(4, 4, date_uuid="not-a-uuid")],
                                ORDERS)
    cleaned = clean_orders(raw)
    counts = {r.column_name: r.violations for r in type_check_counts(cleaned, ORDERS_TABLE).collect()}
    assert counts == {"order_id": 0, "date_uuid": 1, "user_uuid": 0, "card_number": 1,
                      "store_code": 0, "product_code": 0, "product_quantity": 1}
    typed = {r.order_id: r.product_quantity for r in conform(cleaned, ORDERS_TABLE).collect()}
    assert typed[1] is None and typed[3] == -32768
