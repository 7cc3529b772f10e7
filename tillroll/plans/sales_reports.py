"""Reports over the wide sales: customers in time, card misuse, subtotals, trends and summaries.

Sales are all orders of fitting types and unique ids, with the attributes of their dimension
rows where those exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.in_time import instant_seconds, pairs_within, with_previous
from tillroll.plans.reports import MONEY, WEB_STORE_CODE
from tillroll.plans.star_schema import landed_sales
from tillroll.sinks.warehouse import Warehouse

# Sketches of 2**14 cells estimate distinct counts with a standard error of 0.8 %.
SKETCH_BITS = 14


def _pence(column: str) -> Column:
    """Exact sum of a money column; nulls add nothing."""
    return F.coalesce(F.sum(F.col(column).cast(MONEY)), F.lit(0).cast(MONEY))


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Each sale with the same customer's previous one and the seconds between them.

    sales: order_id (unique), user_uuid, sale_date, sale_time. Sales at one instant follow
    each other by order_id; those without a date are left out. A customer's first sale has
    null in both columns.
    """
    timed = sales.where("sale_date is not null").select(
        "order_id", "user_uuid", instant_seconds("sale_date", "sale_time").alias("at"))
    found = with_previous(timed, "user_uuid", ["at", "order_id"], F.floor(F.col("at") / 86_400))
    return found.select("order_id", "user_uuid", F.col("previous.order_id").alias("previous_order_id"),
                        (F.col("at") - F.col("previous.at")).alias("seconds_since"))


def customer_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time between purchases of the same customer, for every sale."""
    return purchase_gaps(landed_sales(spark, folder, ["dim_date_times"]))


def country_hops(sales: DataFrame, hours: int = 24) -> DataFrame:
    """Pairs of sales with one card in shops of different countries, at most `hours` apart.

    sales: order_id (unique), card_number, store_code, store_country_code, sale_date, sale_time.
    The web store and sales without a date or country are left out. Cards that were only used
    in one country are set aside before sales are paired.
    """
    shown = sales.where((F.col("store_code") != WEB_STORE_CODE) & F.col("sale_date").isNotNull()
                        & F.col("store_country_code").isNotNull()).select(
        "order_id", "card_number", F.col("store_country_code").alias("country"),
        instant_seconds("sale_date", "sale_time").alias("at"))
    abroad = shown.groupBy("card_number").agg(F.min("country").alias("a"), F.max("country").alias("b")).where("a != b")
    pairs = pairs_within(shown.join(abroad, "card_number", "left_semi"), "card_number", "at", hours * 3600)
    return (pairs.where("first.country != second.country and (first.at < second.at or first.order_id < second.order_id)")
            .select("first.card_number", F.col("first.order_id").alias("first_order_id"),
                    F.col("first.country").alias("first_country"), F.col("second.order_id").alias("second_order_id"),
                    F.col("second.country").alias("second_country"), F.expr("second.at - first.at").alias("seconds_apart")))


def card_country_hops(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Cards used in two countries within a day."""
    return country_hops(landed_sales(spark, folder, ["dim_date_times", "dim_store_details"], "card_number"), hours)


def cube_revenue(sales: DataFrame) -> DataFrame:
    """Orders and revenue by year, country and store type, with every subtotal.

    A flag tells a totalled column from a group whose value is unknown. Sales are reduced to
    their finest groups first, so the eight combinations are made from few rows.
    """
    finest = sales.groupBy(F.year("sale_date").alias("year"), F.col("store_country_code").alias("country_code"),
                           "store_type").agg(F.count("*").alias("n"), _pence("revenue").alias("pounds"))
    return finest.cube("year", "country_code", "store_type").agg(
        *[(F.grouping(c) == 1).alias(f"{name}_total") for c, name in
          (("year", "year"), ("country_code", "country"), ("store_type", "type"))],
        F.sum("n").alias("orders"), F.sum("pounds").cast("double").alias("revenue")).where("orders > 0")


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of all sales by year, country and store type, at every level."""
    return cube_revenue(landed_sales(spark, folder, ["dim_date_times", "dim_store_details", "dim_products"]))


def rolling_revenue(sales: DataFrame, days: int = 28) -> DataFrame:
    """Orders and revenue of each store over the last `days` days, for every calendar day.

    Days without sales are included while their window holds one, up to the last day of all
    stores. Sales are reduced to days first; a store has at most one row per day from there.
    """
    daily = sales.where("sale_date is not null").groupBy("store_code", F.col("sale_date").alias("day")).agg(
        F.count("*").alias("n"), _pence("revenue").alias("pounds"))
    last = daily.agg(F.max("day").alias("last"))
    calendar = daily.join(F.broadcast(last)).select(  # one row
        "store_code", F.explode(F.expr(f"sequence(day, least(date_add(day, {days - 1}), last))")).alias("day")).distinct()
    window = Window.partitionBy("store_code").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return calendar.join(daily, ["store_code", "day"], "left").select(
        "store_code", "day", F.sum("n").over(window).alias("orders"),
        F.sum("pounds").over(window).cast("double").alias("revenue"))


def rolling_store_revenue(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Each store's revenue over the last `days` days, for every day."""
    return rolling_revenue(landed_sales(spark, folder, ["dim_date_times", "dim_products"]), days)


def daily_customers(sales: DataFrame) -> DataFrame:
    """One row per day: the number of sales and a sketch of the customers, which can be merged."""
    return sales.where("sale_date is not null").groupBy("sale_date").agg(
        F.count("*").alias("sales"), F.hll_sketch_agg("user_uuid", SKETCH_BITS).alias("customers"))


def customers_of_periods(daily: DataFrame) -> DataFrame:
    """Sales and distinct customers per day, month and year, from the daily rows alone."""
    starts = F.explode(F.create_map(*[x for p in ("day", "month", "year") for x in (
        F.lit(p), F.trunc("sale_date", p) if p != "day" else F.col("sale_date"))])).alias("period", "start_date")
    return daily.select(starts, "sales", "customers").groupBy("period", "start_date").agg(
        F.sum("sales").alias("sales"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


def active_customers(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Distinct customers of every day, month and year; the daily sketches stay in the warehouse."""
    warehouse = Warehouse.of_session(spark, warehouse_root)
    warehouse.replace("daily_customers", daily_customers(landed_sales(spark, folder, ["dim_date_times"])), label=None)
    return customers_of_periods(warehouse.read("daily_customers"))


def value_percentiles(sales: DataFrame) -> DataFrame:
    """Median and 95th percentile of the revenue of a sale, per store and month.

    Tasks send summaries instead of sales; a result is off by at most one rank in 10,000.
    Sales without a date or revenue are left out.
    """
    found = sales.where("sale_date is not null and revenue is not null").groupBy(
        "store_code", F.trunc("sale_date", "month").alias("month_start")).agg(
        F.count("*").alias("sales"), F.percentile_approx("revenue", [0.5, 0.95], 10_000).alias("p"))
    return found.select("store_code", "month_start", "sales", F.col("p")[0].alias("median_value"),
                        F.col("p")[1].alias("p95_value"))


def sale_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """The usual and the high value of a sale, per store and month."""
    return value_percentiles(landed_sales(spark, folder, ["dim_date_times", "dim_products"]))
