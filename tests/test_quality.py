"""Cleaning yield, rejected orders and the store-source reconciliation."""

from __future__ import annotations

from collections import Counter

from tests.rows import ORDERS, UUID_A, order
from tillroll.plans import jobs
from tillroll.plans.quality import ORDER_COLUMNS, quarantine_rejected_orders


def brute_force_quarantine(rows):
    """Reasons by walking the rows in order, keeping the first copy of each group."""
    seen, out = set(), []
    names = ["level_0", "index", "date_uuid", "first_name", "last_name", "user_uuid",
             "card_number", "store_code", "product_code", "column_1", "product_quantity"]
    for row in rows:
        r = dict(zip(names, row))
        key = tuple(None if r[c] == "NULL" else r[c] for c in ORDER_COLUMNS)
        raw = tuple(r[c] for c in ORDER_COLUMNS)
        if key in seen:
            out.append(raw + ("duplicate",))
            continue
        seen.add(key)
        if any(v is None for v in key):
            out.append(raw + ("incomplete",))
        elif not (key[3] == key[3].lower() and key[3][14] == "4" and key[3][19] in "89ab"):
            out.append(raw + ("bad_user_uuid",))
    return out


def test_quarantine_matches_a_brute_force_walk(spark):
    # Made-up raw orders with copies, missing values and bad user ids.
    rows = [order(1, 1), order(1, 1), order(1, 1, first_name="x"), order(2, 2, store="NULL"),
            order(2, 2, store=None), order(3, 3, uuid=UUID_A.upper()), order(3, 3, uuid=UUID_A.upper()),
            order(4, 4, qty=None), order(5, 5)]
    df = spark.createDataFrame(rows, ORDERS).repartition(3)
    got = Counter(tuple(r) for r in quarantine_rejected_orders(df).collect())
    expected = Counter(brute_force_quarantine(rows))
    # Which copy of NULL-versus-null stays is free; compare reasons per order id.
    assert Counter((r[0], r[-1]) for r in got.elements()) == \
        Counter((r[0], r[-1]) for r in expected.elements())


def test_quarantine_plus_loaded_equals_input(spark, odd_folder):
    from tillroll.sources.landing import read_landed
    raw = read_landed(spark, odd_folder, "orders_table")
    rejected = quarantine_rejected_orders(raw)
    assert rejected.count() + jobs.load_orders(spark, odd_folder).count() == raw.count()


def test_cleaning_yield_counts(spark, medium_folder):
    got = {r.table_name: r for r in jobs.cleaning_yield(spark, medium_folder).collect()}
    assert got["orders_table"].rows_out == jobs.load_orders(spark, medium_folder).count()
    assert all(r.rows_removed == r.rows_in - r.rows_out >= 0 for r in got.values())


def test_store_differences_are_empty_for_identical_sources(spark, medium_folder):
    from tillroll.plans.quality import store_source_differences
    stores = jobs.load_stores(spark, medium_folder)
    assert store_source_differences(stores, stores).count() == 0
    changed = stores.withColumn("staff_numbers", stores.staff_numbers + 1)
    got = store_source_differences(stores, changed).collect()
    assert got and all(r.differing_columns == ["staff_numbers"] for r in got)
    gone = store_source_differences(stores, stores.limit(0)).collect()
    assert len(gone) == stores.count() and all(r.in_snapshot and not r.in_api for r in gone)
