"""The enforced star schema and the wide sales table."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.plans import constraints, loads
from tillroll.plans.star_schema import enforce_star_schema, judge_rows, sales_mart
from tillroll.plans.warehouse import split_by_key
from tillroll.schemas import DIM_CARD_DETAILS, FOREIGN_KEYS, ORDERS_TABLE, WAREHOUSE_TABLES
from tillroll.sinks.warehouse import Warehouse
from tests.rows import ORDERS, order


@pytest.fixture(scope="module")
def enforced(spark, tmp_path_factory):
    import os
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    root = str(tmp_path_factory.mktemp("enforced"))
    report = {r.table_name: r for r in enforce_star_schema(spark, folder, root).collect()}
    return folder, Warehouse(spark, root), report


def test_repeated_mistyped_and_shared_rows_are_told_apart(spark, scratch_dir):
    # Made-up orders; labels differ where rows must survive the first removal of copies.
    raw = spark.createDataFrame([
        order(1, 1), order(1, 1), order(1, 2),          # equal once the label is gone
        order(2, 3), order(2, 4, qty=7),                # one id, two orders
        order(3, 5, store="a-code-too-long"), order(3, 6),  # the misfit does not count as a sharer
        order(4, 7)], ORDERS)
    judged = judge_rows(Warehouse(spark, scratch_dir), ORDERS_TABLE, raw)
    got = Counter((r.order_id, r._reason) for r in judged.collect())
    assert got == {(1, None): 1, (2, "key"): 2, (3, "type"): 1, (3, None): 1, (4, None): 1}
    loaded = loads.load_rows(ORDERS_TABLE, raw).count()
    assert judged.agg(F.sum("_copies")).first()[0] == loaded


def test_counts_add_up_to_the_loaded_rows(spark, enforced):
    folder, warehouse, report = enforced
    loaded = loads.loaded_tables(loads.landed_sources(spark, folder))
    assert set(report) == {t.name for t in WAREHOUSE_TABLES}
    for name, row in report.items():
        assert row.rows_in == loaded[name].count() == sum(row[2:]), name
        assert warehouse.read(name).count() == row.rows_written
        aside = warehouse.read(f"{name}__set_aside")
        assert aside.count() == row.type_rejects + row.key_rejects + row.fk_rejects
        assert aside.where("reason is null").isEmpty()


def test_written_tables_break_no_rule(spark, enforced):
    _folder, warehouse, _report = enforced
    tables = {t.name: warehouse.read(t.name) for t in WAREHOUSE_TABLES}
    assert constraints.conform_types(tables, WAREHOUSE_TABLES).where("violations > 0").isEmpty()
    assert constraints.primary_key_check(tables, WAREHOUSE_TABLES).isEmpty()
    for column, _dimension, _ignore_case in FOREIGN_KEYS:
        assert constraints.foreign_key_violations(tables["orders_table"], tables, column).isEmpty()


def test_sales_mart_holds_each_sale_once_with_its_attributes(spark, enforced, scratch_dir):
    folder, warehouse, report = enforced
    mart = sales_mart(spark, folder, scratch_dir)
    rows = {r.order_id: r for r in mart.collect()}
    orders = report["orders_table"]
    assert len(rows) == mart.count() == orders.rows_written + orders.fk_rejects
    prices = {r.product_code: r.product_price_pounds for r in warehouse.read("dim_products").collect()}
    stores = {r.store_code: r.store_type for r in warehouse.read("dim_store_details").collect()}
    users = {r.user_uuid.lower(): r.country_code for r in warehouse.read("dim_users").collect()}
    dates = {r.date_uuid.lower(): r for r in warehouse.read("dim_date_times").collect()}
    sold = {r.order_id: r.date_uuid.lower() for r in warehouse.read("orders_table").collect()}
    for r in rows.values():
        price = prices.get(r.product_code)
        assert r.unit_price == price and r.store_type == stores.get(r.store_code)
        assert r.user_country_code == users.get(r.user_uuid.lower())
        assert r.revenue == (None if price is None else pytest.approx(price * r.product_quantity))
    for order_id, date_uuid in sold.items():
        sale = dates[date_uuid]
        assert (rows[order_id].sale_time, rows[order_id].sale_date.month) == (sale.timestamp, int(sale.month))
    # The table is split by month, so a report on one month reads that month only.
    plan = Warehouse(spark, scratch_dir).read("sales_mart").where("sale_year = 2005 and sale_month = 3")
    assert "PartitionFilters: [isnotnull(sale_year" in plan._jdf.queryExecution().toString()


def test_few_shared_keys_are_sent_to_the_rows(spark, scratch_dir):
    """Orders made up for the test; the rows themselves are neither moved nor written again."""
    raw = spark.createDataFrame([order(i, i) for i in range(50)] + [order(7, 90, qty=9)], ORDERS)
    judged = judge_rows(Warehouse(spark, scratch_dir), ORDERS_TABLE, raw)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r.order_id for r in judged.where("_reason = 'key'").collect()] == [7, 7]


def test_rows_with_a_key_of_their_own_are_not_moved(spark, scratch_dir):
    """Orders and cards made up for the test; no row is compared whose key no other row holds."""
    warehouse = Warehouse(spark, scratch_dir)
    raw = spark.createDataFrame([order(i, i) for i in range(50)] + [order(7, 90, qty=9)], ORDERS)
    alone, sharing = split_by_key(warehouse, ORDERS_TABLE, raw)
    assert "Exchange hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()
    assert alone.count() == 49 and [r.level_0 for r in sharing.collect()] == [7, 7]
    cards = spark.createDataFrame([("??12",), ("12",), ("1?2",), (None,), (None,)], "card_number string")
    assert [r.card_number for r in split_by_key(warehouse, DIM_CARD_DETAILS, cards)[0].collect()] == ["1?2"]
