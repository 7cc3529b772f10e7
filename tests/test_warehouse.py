"""The versioned warehouse sink and the warehouse build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.rows import ORDERS, order
from tillroll.plans import jobs, warehouse
from tillroll.plans.loads import clean_source, landed_sources
from tillroll.plans.warehouse import build_warehouse, load_table, stage_cleaned
from tillroll.schemas import ORDERS_TABLE, WAREHOUSE_TABLES
from tillroll.sinks.warehouse import KeyViolation, Warehouse


def test_replace_reads_back_exactly_without_label(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    df = spark.createDataFrame([(0, 1, "a"), (1, 1, "a"), (2, 2, None)], "index long, k long, v string")
    wh.replace("t", df)
    back = wh.read("t")
    assert back.columns == ["k", "v"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(1, "a"), (1, "a"), (2, None)], key=str)


def test_key_violation_keeps_the_previous_table(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.replace("t", spark.createDataFrame([(1, "old")], "k long, v string"), key="k")
    with pytest.raises(KeyViolation):
        wh.replace("t", spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string"), key="k")
    with pytest.raises(KeyViolation):
        wh.replace("t", spark.createDataFrame([(None, "a")], "k long, v string"), key="k")
    assert [tuple(r) for r in wh.read("t").collect()] == [(1, "old")]


def test_non_tables_are_refused(spark, scratch_dir):
    with pytest.raises(TypeError):
        Warehouse(spark, scratch_dir).replace("t", [(1, 2)])


def test_an_uncommitted_write_is_invisible(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.replace("t", spark.createDataFrame([(1,)], "k long"))
    wh.write_version("t", spark.createDataFrame([(2,), (3,)], "k long"))
    os.makedirs(f"{scratch_dir}/t/_commits/9999999999999-partial/_temporary", exist_ok=True)
    assert [r.k for r in wh.read("t").collect()] == [1]


def test_build_reports_checks_and_writes_only_clean_tables(spark, medium_folder, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    report = {r.table_name: r for r in
              jobs.build_warehouse(spark, medium_folder, warehouse_root=scratch_dir).collect()}
    assert list(report) == [t.name for t in WAREHOUSE_TABLES]
    for name, r in report.items():
        assert r.written == (r.key_violations == 0 and r.type_violations == 0)
        assert wh.exists(name) == r.written
        if r.written:
            assert wh.read(name).count() == r.rows
    assert report["orders_table"].fk_violations == jobs.orphan_orders(spark, medium_folder).count()
    assert report["dim_users"].key_violations > 0


def test_rebuild_changes_no_table(spark, medium_folder, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    first = jobs.build_warehouse(spark, medium_folder, warehouse_root=scratch_dir).collect()
    versions = {t.name: wh.current(t.name).version for t in WAREHOUSE_TABLES if wh.exists(t.name)}
    second = jobs.build_warehouse(spark, medium_folder, warehouse_root=scratch_dir).collect()
    assert first == second
    assert versions == {n: wh.current(n).version for n in versions}


def test_resume_skips_committed_tables_and_redoes_the_rest(spark, medium_folder, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    sources = landed_sources(spark, medium_folder)
    build_warehouse(spark, sources, wh, "run-1", tables=WAREHOUSE_TABLES[:3])
    store_commit = wh.current("dim_store_details")
    wh.write_version("dim_products", spark.createDataFrame([("half",)], "x string"))
    resumed = build_warehouse(spark, sources, wh, "run-1").collect()
    fresh = jobs.build_warehouse(spark, medium_folder,
                                 warehouse_root=scratch_dir + "-fresh").collect()
    assert resumed == fresh
    assert wh.commit_of_run("dim_store_details", "run-1") == store_commit
    assert "x" not in wh.read("dim_products").columns
    again = build_warehouse(spark, sources, wh, "run-1").collect()
    assert again == resumed


def test_export_writes_quoted_csv_in_report_order(spark, medium_folder, scratch_dir):
    counts = {r.report: r.row_count for r in
              jobs.export_reports_csv(spark, medium_folder, out_dir=scratch_dir).collect()}
    assert counts["top_sales_months"] == 6 and counts["sales_by_channel"] == 2
    lines = spark.read.text(f"{scratch_dir}/top_sales_months").collect()
    assert lines[0].value == '"month","total_sales"'
    expected = jobs.top_sales_months(spark, medium_folder).collect()
    assert [line.value for line in lines[1:]] == [f'"{r.month}","{r.total_sales:.2f}"'
                                                  for r in expected]


def test_csv_nulls_are_empty_fields_and_quotes_doubled(spark, scratch_dir):
    from tillroll.sinks.csv_reports import write_report_csv
    df = spark.createDataFrame([('say "hi"', None, 1.5)], "a string, b string, m double")
    write_report_csv(df, f"{scratch_dir}/r", money_columns=["m"])
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/r").collect()]
    assert lines == ['"a","b","m"', '"say ""hi""",,"1.50"']


def test_warehouse_sql_runs_over_the_six_tables(spark, medium_folder):
    got = jobs.warehouse_sql(spark, medium_folder,
                             "SELECT COUNT(*) AS n FROM orders_table WHERE product_quantity > :q",
                             args={"q": 0}).first().n
    assert got == jobs.load_orders(spark, medium_folder).count()
    assert jobs.warehouse_sql(spark, medium_folder).filter(F.col("orders") > 0).count() > 0


def test_sql_over_committed_tables(spark, medium_folder, scratch_dir):
    jobs.build_warehouse(spark, medium_folder, warehouse_root=scratch_dir)
    got = jobs.committed_warehouse_sql(
        spark, "SELECT COUNT(*) AS n FROM dim_store_details", warehouse_root=scratch_dir).first().n
    assert got == jobs.load_stores(spark, medium_folder).count()


def test_build_writes_the_violating_keys(spark, medium_folder, scratch_dir):
    from tillroll.plans.warehouse import violations_table
    report = {r.table_name: r for r in
              jobs.build_warehouse(spark, medium_folder, warehouse_root=scratch_dir).collect()}
    wh = Warehouse(spark, scratch_dir)
    keys = wh.read(violations_table("dim_users", "key"))
    assert keys.agg(F.sum("occurrences")).first()[0] == report["dim_users"].key_violations
    orphans = wh.read(violations_table("orders_table", "foreign_key"))
    assert orphans.count() == report["orders_table"].fk_violations
    assert wh.read(violations_table("dim_store_details", "key")).count() == 0


def test_a_resumed_run_reads_its_own_version(spark, scratch_dir):
    """Run "a" resumes after run "b" replaced the table, with b's commit the newest."""
    house = Warehouse(spark, scratch_dir)
    for run, n in (("a", 3), ("b", 5)):
        house.commit("t", house.write_version("t", spark.range(n)), run, n)
    assert house.read("t").count() == 5
    assert house.read_version("t", house.commit_of_run("t", "a")).count() == 3


def test_commits_rise_when_the_clock_runs_backwards(spark, scratch_dir, monkeypatch):
    house = Warehouse(spark, scratch_dir)
    house.commit("t", house.write_version("t", spark.range(1)), "a", 1)
    monkeypatch.setattr("time.time", lambda: 1.0)
    house.commit("t", house.write_version("t", spark.range(2)), "b", 2)
    assert house.read("t").count() == 2


def test_cleaning_in_two_parts_equals_cleaning_at_once(spark, scratch_dir):
    """Orders made up for the test: copies, an id held by two orders, and orders of their own."""
    raw = spark.createDataFrame([order(i, i) for i in range(20)] + [order(3, 3), order(4, 90), order(5, 91, store="NULL")], ORDERS)
    alone, sharing = stage_cleaned(Warehouse(spark, scratch_dir), ORDERS_TABLE, raw)
    assert sorted(r.order_id for r in sharing.collect()) == [3, 4, 4, 5]
    assert sorted(map(tuple, alone.union(sharing).collect())) == sorted(map(tuple, clean_source(ORDERS_TABLE, raw).collect()))


def test_exported_reports_share_tables_cleaned_once(spark, small_folder, scratch_dir, monkeypatch):
    cleaned = []
    monkeypatch.setattr(warehouse, "stage_cleaned", lambda store, table, raw: cleaned.append(table.name) or stage_cleaned(store, table, raw))
    assert jobs.export_reports_csv(spark, small_folder, scratch_dir + "/reports").count() == len(jobs.EXPORTED_REPORTS)
    assert sorted(cleaned) == ["dim_date_times", "dim_products", "dim_store_details", "orders_table"]


def test_types_are_checked_in_one_pass_over_the_rows(spark, scratch_dir, monkeypatch):
    """Orders made up for the test: one store code is too long, one order is incomplete."""
    raw = spark.createDataFrame([order(1, 1), order(2, 2, store="ST-1234567890"), order(3, 3, store=None)], ORDERS)
    files, replace = {}, Warehouse.replace_if_changed
    monkeypatch.setattr(Warehouse, "replace_if_changed",
                        lambda house, name, df, run_id="": files.update({name: df.inputFiles()}) or replace(house, name, df, run_id))
    house = Warehouse(spark, scratch_dir)
    report, _rows = load_table(house, ORDERS_TABLE, raw, "run")
    assert report == {"table_name": "orders_table", "rows": 2, "key_violations": 0, "type_violations": 1, "written": False}
    violations = "orders_table__type_violations"
    assert [tuple(r) for r in house.read(violations).collect()] == [("orders_table", "store_code", "varchar(12)", 1)]
    assert files[violations] and all("/orders_table-types-" in f for f in files[violations])
    report, _rows = load_table(house, ORDERS_TABLE, raw.limit(0), "empty")
    assert report == {"table_name": "orders_table", "rows": 0, "key_violations": 0, "type_violations": 0, "written": True}
