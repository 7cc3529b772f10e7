"""Business reports over the cleaned warehouse tables.

Revenue is the sum of product_quantity times product_price_pounds, summed exactly in
pence (a price beyond 18 digits counts as unknown) and rounded to 2 places halves away from zero. Orders are reduced before they
meet a dimension: by (store, product) for the store reports and per sale time for the
calendar reports, so a store or product holding a large share of all orders is merged
by map-side partial aggregation rather than landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"

# The store code of the chain's web shop.
WEB_STORE_CODE = "WEB-1388012W"

# Seconds in a 365-day year, the span the sale cadence divides among a year's sales.
SECONDS_PER_YEAR = 31_536_000

# Partial years of the sales history, left out of the cadence report by default.
PARTIAL_YEARS = ("1992", "2022")


def _money(col: Column) -> Column:
    """A decimal revenue total rounded to pence, as a double."""
    return F.round(col, 2).cast("double")


def price_lookup(products: DataFrame) -> DataFrame:
    """product_code -> summed price and row count; one row per code.

    A code held by several product rows joins each order once per row, as a plain
    join would; summing the prices here keeps the lookup unique.
    """
    return products.groupBy("product_code").agg(
        F.sum(F.col("product_price_pounds").try_cast(MONEY)).alias("_price"),
        F.count(F.lit(1)).alias("_copies"))


def store_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per store code: orders, units, orders joined to a product and their revenue.

    Orders are first reduced to (store, product) totals, then priced.
    """
    pairs = orders.groupBy("store_code", "product_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("product_quantity").alias("_units"))
    priced = pairs.join(price_lookup(products), "product_code", "left")
    return priced.groupBy("store_code").agg(
        F.sum("_n").alias("orders"),
        F.sum("_units").alias("units"),
        F.sum(F.col("_n") * F.coalesce(F.col("_copies"), F.lit(0))).alias("joined_orders"),
        F.sum(F.col("_units") * F.col("_price")).alias("revenue"))


def store_revenue_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per store code of the orders, unknown stores included."""
    totals = store_totals(orders, products)
    return totals.select("store_code", F.col("orders").cast("long"),
                         F.col("units").cast("long"), _money(F.col("revenue")).alias("revenue"))


def _store_grid(orders: DataFrame, stores: DataFrame, products: DataFrame,
                keys: Sequence[str]) -> DataFrame:
    totals = store_totals(orders, products)
    joined = totals.join(stores.select("store_code", *keys), "store_code")
    return (joined.groupBy(*keys)
                  .agg(F.sum("joined_orders").cast("long").alias("orders"),
                       F.sum("revenue").alias("_revenue"))
                  .filter(F.col("orders") > 0))


def revenue_by_country_store_type(orders: DataFrame, stores: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Orders and revenue for every (country_code, store_type) with joined orders."""
    grid = _store_grid(orders, stores, products, ["country_code", "store_type"])
    return grid.select("country_code", "store_type", "orders",
                       _money(F.col("_revenue")).alias("total_sales"))


def country_sales_by_store_type(orders: DataFrame, stores: DataFrame, products: DataFrame,
                                country_code: str = "DE") -> DataFrame:
    """Revenue per store type within one country, smallest first."""
    grid = _store_grid(orders, stores.filter(F.col("country_code") == country_code),
                       products, ["store_type"])
    return (grid.select("store_type", _money(F.col("_revenue")).alias("total_sales"))
                .orderBy(F.col("total_sales").asc_nulls_last(), F.col("store_type").asc()))


def sales_share_by_store_type(orders: DataFrame, stores: DataFrame, products: DataFrame
                              ) -> DataFrame:
    """Revenue and percentage of all revenue per store type, unordered.

    The denominator is the revenue of every order joined to its product, whether or
    not its store is known, so the percentages may total less than 100. It is summed
    over the per-store totals (one row per store code) before the store join; both uses of
    those totals share one exchange.
    """
    totals = store_totals(orders, products)
    grand = totals.agg(F.sum("revenue").alias("_grand"))
    grid = (totals.join(F.broadcast(grand))  # one row
                  .join(stores.select("store_code", "store_type"), "store_code")
                  .groupBy("store_type")
                  .agg(F.sum("revenue").alias("_revenue"),
                       F.sum("joined_orders").alias("_orders"),
                       F.first("_grand").alias("_grand"))
                  .filter(F.col("_orders") > 0))
    share = F.try_divide(F.col("_revenue") * 100, F.col("_grand"))
    return grid.select("store_type", _money(F.col("_revenue")).alias("total_sales"),
                       _money(share).alias("percentage_total(%)"))


def top_customers_by_revenue(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the highest revenue: user_uuid, orders, total_sales.

    Orders per user follow a steep power law, so orders are first reduced to
    (user, product) totals by a partial aggregate, then priced. Orders whose product
    is unknown count in `orders` but add no revenue; ties by user_uuid.
    """
    pairs = orders.groupBy("user_uuid", "product_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("product_quantity").alias("_units"))
    per_user = (pairs.join(price_lookup(products), "product_code", "left").groupBy("user_uuid")
                     .agg(F.sum("_n").cast("long").alias("orders"),
                          _money(F.sum(F.col("_units") * F.col("_price"))).alias("total_sales")))
    return (per_user.orderBy(F.col("total_sales").desc_nulls_last(), F.col("user_uuid"))
                    .limit(k))


def sales_by_weight_class(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per product weight class, largest revenue first.

    Orders are reduced per product before meeting the catalogue; orders whose product
    is unknown are left out. Ordered by revenue descending, ties by class.
    """
    per_product = orders.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("product_quantity").alias("_units"))
    catalogue = products.select("product_code", "weight_class",
                                F.col("product_price_pounds").try_cast(MONEY).alias("_price"))
    joined = per_product.join(catalogue, "product_code")
    return (joined.groupBy("weight_class")
                  .agg(F.sum("_n").cast("long").alias("orders"),
                       F.sum("_units").cast("long").alias("units"),
                       _money(F.sum(F.col("_units") * F.col("_price"))).alias("total_sales"))
                  .orderBy(F.col("total_sales").desc_nulls_last(), "weight_class"))


def date_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per date_uuid: orders joined to a product and their revenue.

    Adaptive execution broadcasts the prices if their measured size allows it and splits
    a product that holds many orders otherwise.
    """
    priced = orders.join(price_lookup(products), "product_code").select(
        "date_uuid", F.col("_copies").alias("_n"),
        (F.col("product_quantity") * F.col("_price")).alias("_revenue"))
    return priced.groupBy("date_uuid").agg(F.sum("_n").alias("joined_orders"),
                                           F.sum("_revenue").alias("revenue"))


def _calendar_grid(orders: DataFrame, dates: DataFrame, products: DataFrame,
                   keys: Sequence[str]) -> DataFrame:
    totals = date_totals(orders, products)
    joined = totals.join(dates.select("date_uuid", *keys), "date_uuid")
    return (joined.groupBy(*keys)
                  .agg(F.sum("joined_orders").cast("long").alias("orders"),
                       _money(F.sum("revenue")).alias("total_sales"))
                  .filter(F.col("orders") > 0))


def monthly_revenue_by_year(orders: DataFrame, dates: DataFrame, products: DataFrame
                            ) -> DataFrame:
    """Orders and revenue for every (year, month) with joined orders."""
    return _calendar_grid(orders, dates, products, ["year", "month"]).select(
        "year", "month", "orders", "total_sales")


def top_sales_year_months(orders: DataFrame, dates: DataFrame, products: DataFrame,
                          k: int = 10) -> DataFrame:
    """The k (year, month) pairs with the highest revenue; a null total sorts first."""
    grid = _calendar_grid(orders, dates, products, ["year", "month"])
    return (grid.orderBy(F.col("total_sales").desc_nulls_first(), "year", "month")
                .limit(k).select("year", "month", "total_sales"))


def top_sales_months(orders: DataFrame, dates: DataFrame, products: DataFrame,
                     k: int = 6) -> DataFrame:
    """The k calendar months with the highest revenue, pooling all years."""
    grid = _calendar_grid(orders, dates, products, ["month"])
    return (grid.orderBy(F.col("total_sales").desc_nulls_first(), "month")
                .limit(k).select("month", "total_sales"))


def sales_by_channel(orders: DataFrame, web_store_code: str = WEB_STORE_CODE) -> DataFrame:
    """Sales and units through the web store and through all other stores, in one scan.

    Always two rows, Web then Offline; an empty side has 0 sales and null units.
    Orders without a store count in neither.
    """
    store, qty = F.col("store_code"), F.col("product_quantity")
    web, offline = store == web_store_code, store != web_store_code
    totals = orders.agg(
        F.count_if(web).alias("web_n"), F.sum(F.when(web, qty)).alias("web_units"),
        F.count_if(offline).alias("off_n"), F.sum(F.when(offline, qty)).alias("off_units"))
    return channel_rows(totals)


def channel_rows(totals: DataFrame) -> DataFrame:
    """The two channel rows from one row of web_n, web_units, off_n and off_units."""
    rows = F.array(
        F.struct(F.lit("Web").alias("location"), F.col("web_n").alias("numbers_of_sales"),
                 F.col("web_units").alias("product_quantity_count")),
        F.struct(F.lit("Offline").alias("location"), F.col("off_n").alias("numbers_of_sales"),
                 F.col("off_units").alias("product_quantity_count")))
    return totals.select(F.inline(rows)).select(
        "location", F.col("numbers_of_sales").cast("long"),
        F.col("product_quantity_count").cast("long"))


def stores_per_country(stores: DataFrame) -> DataFrame:
    """Number of stores per country code."""
    return stores.groupBy("country_code").agg(F.count(F.lit(1)).alias("total_no_stores"))


def busiest_localities(stores: DataFrame, threshold: int = 10) -> DataFrame:
    """Localities with at least `threshold` stores, most first (a threshold, not a top-k)."""
    return (stores.groupBy("locality").agg(F.count(F.lit(1)).alias("total_no_stores"))
                  .filter(F.col("total_no_stores") >= threshold)
                  .orderBy(F.col("total_no_stores").desc(), F.col("locality").asc_nulls_last()))


def staff_per_country(stores: DataFrame) -> DataFrame:
    """Total staff per country code, largest first."""
    return (stores.groupBy("country_code")
                  .agg(F.sum("staff_numbers").cast("long").alias("total_staff_numbers"))
                  .orderBy(F.col("total_staff_numbers").desc_nulls_last(),
                           F.col("country_code").asc_nulls_last()))


# --- pace of sales -----------------------------------------------------------------

def time_of_day_seconds(timestamp: Column) -> Column:
    """Seconds since midnight of an HH:MM:SS time of day; null when not a valid time."""
    valid = timestamp.rlike(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    parts = [F.split_part(timestamp, F.lit(":"), F.lit(i)).cast("long") for i in (1, 2, 3)]
    return F.when(valid, parts[0] * 3600 + parts[1] * 60 + parts[2])


def sale_instant_seconds(dates: DataFrame) -> Column:
    """Seconds since the epoch of a sale's date and time; null when they form no instant."""
    day = F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-M-d")
    return F.unix_date(day).cast("long") * 86400 + time_of_day_seconds(F.col("timestamp"))


def _duration_json(micros: Column) -> Column:
    """{"hours": H, "minutes": M, "seconds": S.ffffff} of a duration in microseconds."""
    hours = F.floor(micros / 3_600_000_000).cast("long")
    minutes = F.floor((micros % 3_600_000_000) / 60_000_000).cast("long")
    seconds = ((micros % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.to_json(F.struct(hours.alias("hours"), minutes.alias("minutes"),
                              seconds.alias("seconds")))


def _mean_gap(dates: DataFrame, seconds: Column) -> DataFrame:
    """Per year with at least two values: the mean gap between consecutive values.

    Consecutive gaps of a sorted list sum to its range, so the mean is
    (max - min) / (n - 1): a partial aggregate, with no sort of a whole year in one task.
    """
    per_year = (dates.select("year", seconds.alias("_s")).filter(F.col("_s").isNotNull())
                     .groupBy("year")
                     .agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"),
                          F.count(F.lit(1)).alias("_n"))
                     .filter(F.col("_n") >= 2))
    mean = F.round((F.col("_hi") - F.col("_lo")).cast("decimal(38,0)") * 1_000_000
                   / (F.col("_n") - 1), 0).cast("long")
    return (per_year.select("year", mean.alias("_mean"))
                    .orderBy(F.col("_mean").desc(), F.col("year").asc())
                    .select("year", _duration_json(F.col("_mean")).alias("actual_time_taken")))


def mean_sale_gap(dates: DataFrame) -> DataFrame:
    """Per year, the mean time between consecutive sales in date-and-time order, longest first."""
    return _mean_gap(dates, sale_instant_seconds(dates))


def mean_sale_gap_legacy(dates: DataFrame) -> DataFrame:
    """Per year, the mean gap between sales ordered by time of day only, ignoring the date."""
    return _mean_gap(dates, time_of_day_seconds(F.col("timestamp")))


def sale_gaps(dates: DataFrame) -> DataFrame:
    """For every sale time, the gap in seconds to the next sale of its year in time-of-day order.

    Ties are ordered by date_uuid. A time of day has at most 86,400 values, so the work
    is split in two bounded parts: per (year, second) the largest date_uuid and the next
    occupied second (a window over at most 86,400 rows per year), then a join back to
    every row. A row that is not the last of its second has gap 0; the last one's gap
    runs to the next occupied second; the year's last row and rows without a valid time
    have a null gap.

    Both sides come from the same cleaned rows, whose exchange the plan reuses. The
    join is left to adaptive execution, which broadcasts the per-second side from its
    measured size and splits a second that holds many rows.
    """
    # Copies of a sale time are numbered, so that only one of them is the last of its second.
    rows = (dates.groupBy("year", "date_uuid", "timestamp").agg(F.count(F.lit(1)).alias("_copies"))
                 .withColumn("_later", F.explode(F.expr("sequence(0L, _copies - 1)")))
                 .select("year", "date_uuid", "timestamp", "_later",
                         time_of_day_seconds(F.col("timestamp")).alias("_s")))
    # Rows without a valid time form a null second; it sorts first and never matches
    # in the join, and leaving it in keeps both sides on one reused exchange.
    seconds = (rows.groupBy("year", "_s")
                   .agg(F.max("date_uuid").alias("_last"))
                   .withColumn("_next", F.lead("_s").over(Window.partitionBy("year").orderBy("_s"))))
    joined = rows.join(seconds, ["year", "_s"], "left")
    gap = (F.when(F.col("_s").isNull(), F.lit(None))
            .when((F.col("date_uuid") < F.col("_last")) | (F.col("_later") > 0), F.lit(0))
            .otherwise(F.col("_next") - F.col("_s")))
    return joined.select("year", "date_uuid", "timestamp", gap.cast("long").alias("gap_seconds"))


def sale_cadence(dates: DataFrame, excluded_years: Sequence[str] = PARTIAL_YEARS,
                 k: int = 5) -> DataFrame:
    """Seconds between sales per year from its sale count, for the k slowest years."""
    per_year = (dates.filter(~F.col("year").isin(*excluded_years))
                     .groupBy("year").agg(F.count(F.lit(1)).alias("_n")))
    avg = F.floor(F.lit(SECONDS_PER_YEAR) / F.col("_n")).cast("long")
    text = F.format_string('"hours": %d, "minutes": %d, "seconds": %d',
                           F.floor(avg / 3600).cast("long"),
                           F.floor((avg % 3600) / 60).cast("long"), avg % 60)
    return (per_year.select("year", text.alias("actual_time_taken"),
                            avg.alias("average_seconds"))
                    .orderBy(F.col("average_seconds").desc(), F.col("year").asc())
                    .limit(k))
