"""Reports on small cleaned tables, plus invariants over the landed test tables."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import CLEAN_ORDERS, CLEAN_PRODUCTS, CLEAN_STORES, DATES
from tillroll.plans import jobs, loads, reports


def orders(spark, rows):
    return spark.createDataFrame(
        [(i, f"d{i}", "u", "c", s, p, q) for i, (s, p, q) in enumerate(rows)], CLEAN_ORDERS)


def products(spark, prices):
    return spark.createDataFrame(
        [("x", price, 1.0, "c", "e", None, "u", True, code, "Light")
         for code, price in prices.items()], CLEAN_PRODUCTS)


def stores(spark, rows):
    return spark.createDataFrame(
        [("a", 0.0, loc, code, 5, None, kind, 0.0, cc, "Europe") for code, kind, cc, loc in rows],
        CLEAN_STORES)


def test_locality_threshold_is_not_a_top_k(spark):
    rows = [(f"A{i}", "Local", "GB", "Nine") for i in range(9)] + \
           [(f"B{i}", "Local", "GB", "Ten") for i in range(10)] + [("W", "Web", "GB", None)]
    got = reports.busiest_localities(stores(spark, rows)).collect()
    assert [(r.locality, r.total_no_stores) for r in got] == [("Ten", 10)]


def test_channel_rows_exist_without_web_orders(spark):
    o = orders(spark, [("ST-1", "P", 2), ("ST-2", "P", 3), (None, "P", 4)])
    got = reports.sales_by_channel(o).collect()
    assert [tuple(r) for r in got] == [("Web", 0, None), ("Offline", 2, 5)]


def test_store_type_shares_count_orders_of_unknown_stores(spark):
    o = orders(spark, [("ST-1", "P", 1), ("GONE", "P", 1), ("ST-1", "Q", 1)])
    p = products(spark, {"P": 10.0, "Q": None})
    s = stores(spark, [("ST-1", "Local", "GB", "T")])
    got = reports.sales_share_by_store_type(o, s, p).collect()
    assert [tuple(r) for r in got] == [("Local", 10.0, 50.0)]


def test_revenue_is_exact_in_pence(spark):
    o = orders(spark, [("ST-1", "P", 3)] * 10)
    p = products(spark, {"P": 0.1})
    got = reports.store_revenue_totals(o, p).collect()
    assert [tuple(r) for r in got] == [("ST-1", 10, 30, 3.0)]


def date_rows(spark, rows):
    return spark.createDataFrame(
        [(t, m, y, d, "Morning", f"id{i}") for i, (y, m, d, t) in enumerate(rows)], DATES)


def test_sale_gap_uses_the_date_and_legacy_ignores_it(spark):
    d = date_rows(spark, [("2000", "1", "1", "10:00:00"), ("2000", "1", "2", "09:00:00")])
    legacy = json.loads(reports.mean_sale_gap_legacy(d).first().actual_time_taken)
    default = json.loads(reports.mean_sale_gap(d).first().actual_time_taken)
    assert (legacy["hours"], legacy["minutes"], float(legacy["seconds"])) == (1, 0, 0.0)
    assert (default["hours"], default["minutes"], float(default["seconds"])) == (23, 0, 0.0)


def test_years_with_one_sale_are_omitted(spark):
    d = date_rows(spark, [("2000", "1", "1", "10:00:00"), ("2001", "1", "1", "10:00:00"),
                          ("2001", "1", "1", "10:00:01"), ("2001", "1", "1", "10:00:03")])
    got = reports.mean_sale_gap(d).collect()
    assert [r.year for r in got] == ["2001"]
    assert json.loads(got[0].actual_time_taken)["seconds"] == 1.5


def test_cadence_text(spark):
    d = spark.range(3831).select(F.lit("10:00:00").alias("timestamp"), F.lit("1").alias("month"),
                                 F.lit("2005").alias("year"), F.lit("1").alias("day"),
                                 F.lit("Morning").alias("time_period"),
                                 F.col("id").cast("string").alias("date_uuid"))
    got = reports.sale_cadence(d).first()
    assert (got.average_seconds, got.actual_time_taken) == (
        8231, '"hours": 2, "minutes": 17, "seconds": 11')
    assert reports.sale_cadence(d, excluded_years=("2005",)).count() == 0


def test_sale_gaps_equal_a_window_over_each_year(spark, medium_folder):
    dates = loads.load_date_times(spark, medium_folder)
    got = reports.sale_gaps(dates)
    secs = reports.time_of_day_seconds(F.col("timestamp"))
    w = Window.partitionBy("year").orderBy(secs.asc_nulls_last(), F.col("date_uuid"))
    brute = dates.select("year", "date_uuid", "timestamp",
                         (F.lead(secs).over(w) - secs).cast("long").alias("gap_seconds"))
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_mean_gap_closed_form_equals_mean_of_window_gaps(spark, medium_folder):
    dates = loads.load_date_times(spark, medium_folder)
    gaps = reports.sale_gaps(dates).filter(F.col("gap_seconds").isNotNull())
    mean = gaps.groupBy("year").agg(F.avg("gap_seconds").alias("m"))
    closed = reports.mean_sale_gap_legacy(dates).select(
        "year", F.get_json_object("actual_time_taken", "$.hours").cast("double").alias("h"),
        F.get_json_object("actual_time_taken", "$.minutes").cast("double").alias("mi"),
        F.get_json_object("actual_time_taken", "$.seconds").cast("double").alias("s"))
    both = closed.join(mean, "year").collect()
    assert both
    for r in both:
        assert abs(r.h * 3600 + r.mi * 60 + r.s - r.m) < 1e-5


def test_channel_counts_add_up_to_orders_with_a_store(spark, medium_folder):
    o = loads.load_orders(spark, medium_folder)
    got = {r.location: r.numbers_of_sales for r in reports.sales_by_channel(o).collect()}
    assert got["Web"] + got["Offline"] == o.filter(F.col("store_code").isNotNull()).count()
    assert got["Web"] > 0


def test_reports_do_not_depend_on_partitioning(spark, medium_folder):
    o = loads.load_orders(spark, medium_folder)
    d = loads.load_date_times(spark, medium_folder)
    p = loads.load_products(spark, medium_folder)
    a = reports.monthly_revenue_by_year(o, d, p).collect()
    b = reports.monthly_revenue_by_year(o.repartition(3), d.repartition(5), p.coalesce(1)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_building_a_report_plan_starts_no_job(spark, medium_folder):
    o = loads.load_orders(spark, medium_folder)
    p = loads.load_products(spark, medium_folder)
    d = loads.load_date_times(spark, medium_folder)
    s = loads.load_stores(spark, medium_folder)
    spark.sparkContext.setJobGroup("planning-only", "plans")
    try:
        for plan in (reports.top_sales_months(o, d, p), reports.store_revenue_totals(o, p),
                     reports.sales_share_by_store_type(o, s, p), reports.sales_by_weight_class(o, p)):
            plan._jdf.queryExecution().optimizedPlan()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning-only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_gaps_of_repeated_sale_times_sum_to_the_range(spark):
    rows = [("2001", "a", "10:00:00"), ("2001", "a", "10:00:00"), ("2001", "b", "10:00:00"),
            ("2001", "c", "10:00:30"), ("2001", "c", "10:00:30"), ("2001", "d", "11:00:00")]
    dates = spark.createDataFrame(rows, "year string, date_uuid string, timestamp string")
    gaps = [r.gap_seconds for r in reports.sale_gaps(dates).collect()]
    assert len(gaps) == 6 and gaps.count(None) == 1
    assert sorted(g for g in gaps if g is not None) == [0, 0, 0, 30, 3570]


def test_cleaning_and_reports_run_without_python_workers(spark, medium_folder):
    plan = jobs.top_sales_months(spark, medium_folder)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_channel_report_scans_orders_once(spark, medium_folder):
    plan = jobs.sales_by_channel(spark, medium_folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_command_line_lists_the_jobs():
    from tillroll.__main__ import available_jobs
    found = available_jobs()
    assert {"top_sales_months", "build_warehouse", "load_orders", "sale_gaps"} <= set(found)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_no_python_in_cleaning_checks_or_reports(spark, small_folder):
    for job in (jobs.load_users, jobs.load_cards, jobs.load_stores, jobs.load_products,
                jobs.load_orders, jobs.load_date_times, jobs.conform_types,
                jobs.primary_key_check, jobs.orphan_orders, jobs.store_revenue_totals,
                jobs.sales_share_by_store_type, jobs.monthly_revenue_by_year,
                jobs.mean_sale_gap, jobs.sale_gaps, jobs.sale_cadence,
                jobs.quarantine_rejected_orders, jobs.store_source_differences):
        plan = job(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_period_filter_reaches_the_scan(spark, small_folder):
    plan = jobs.filter_time_period(spark, small_folder)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [In(time_period" in plan
