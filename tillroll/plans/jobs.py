"""Runnable jobs: each reads the landed raw tables under `folder` and returns its result.

These are the entry points a scheduler calls. Every job is a lazy DataFrame plan over
the whole tables; nothing is collected to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date, parse_mixed_date
from tillroll.functions.ids import has_uuid_shape, is_canonical_uuid
from tillroll.functions.nulls import CSV_NULL_TOKENS, NULL_TEXT
from tillroll.functions.phones import phone_is_valid
from tillroll.functions.products import (
    is_still_available,
    normalize_text,
    parse_price,
    weight_class,
    weights_to_kg,
    weights_to_kg_legacy,
)
from tillroll.functions.text import first_integer, strip_leading_marks
from tillroll.operators import cleaners
from tillroll.operators.rows import distinct_rows, drop_incomplete, null_sentinels
from tillroll.plans import constraints, customers, loads, quality, reports, warehouse
from tillroll.schemas import WAREHOUSE_TABLES
from tillroll.sinks.csv_reports import write_report_csv
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import store_api
from tillroll.sources.documents import PDF_SIGNATURE, stack_document_tables
from tillroll.sources.landing import read_landed


# --- column repairs over one raw table ----------------------------------------------

def availability_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The still-available flag derived from the catalogue's availability text."""
    p = read_landed(spark, folder, "products")
    return p.select("unnamed_0", "product_code", "removed",
                    is_still_available(F.col("removed")).alias("still_available"))


def normalize_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names with outer white space removed and lower-cased."""
    p = read_landed(spark, folder, "products")
    return p.select("unnamed_0", "product_code",
                    normalize_text(F.col("product_name")).alias("product_name"))


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Pound-sign price text as pounds rounded to pence; unreadable prices null."""
    p = read_landed(spark, folder, "products")
    return p.select("unnamed_0", "product_code", "product_price",
                    parse_price(F.col("product_price")).alias("product_price_pounds"))


def parse_uniform_dates(spark: SparkSession, folder: str, fmt: str = "yyyy-M-d") -> DataFrame:
    """Product added-dates in one format; any other format gives null."""
    p = read_landed(spark, folder, "products")
    return p.select("unnamed_0", "product_code",
                    parse_date(F.col("date_added"), fmt).alias("date_added"))


def product_weights_kg(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text product weights in kilograms, reading the unit after the number."""
    p = read_landed(spark, folder, "products")
    return p.select("unnamed_0", "product_code", "weight",
                    weights_to_kg(F.col("weight")).alias("weight_kg"))


def product_weights_kg_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Product weights as the original cleaning converted them (g or ml anywhere: / 1000)."""
    p = read_landed(spark, folder, "products")
    return p.select("unnamed_0", "product_code", "weight",
                    weights_to_kg_legacy(F.col("weight")).alias("weight_kg"))


def product_weight_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products classed by weight in kilograms."""
    p = read_landed(spark, folder, "products")
    kg = weights_to_kg(F.col("weight"))
    return p.select("unnamed_0", "product_code", kg.alias("weight_kg"),
                    weight_class(kg).alias("weight_class"))


def products_with_uuid_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose uuid has the 8-4-4-4-12 hexadecimal shape, any case or version."""
    return read_landed(spark, folder, "products").filter(has_uuid_shape(F.col("uuid")))


def orders_with_v4_user(spark: SparkSession, folder: str, version: int = 4) -> DataFrame:
    """Orders whose user id is a canonical UUID of `version`."""
    return read_landed(spark, folder, "orders_table").filter(
        is_canonical_uuid(F.col("user_uuid"), version))


def strip_card_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Card numbers with their leading run of question marks removed."""
    c = read_landed(spark, folder, "card_details")
    return c.select("card_number",
                    strip_leading_marks(F.col("card_number")).alias("repaired"))


def first_integer_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Store staff counts read as the first run of digits."""
    s = read_landed(spark, folder, "store_details")
    return s.select("index", "store_code", "staff_numbers",
                    first_integer(F.col("staff_numbers")).alias("staff"))


def fix_continent_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Store continents with the known typos repaired."""
    s = read_landed(spark, folder, "store_details")
    return s.select("index", "store_code",
                    cleaners.fix_continent(F.col("continent")).alias("continent"))


def null_unknown_country(spark: SparkSession, folder: str,
                         allowed: tuple[str, ...] = cleaners.CHAIN_COUNTRIES) -> DataFrame:
    """Store country codes outside the chain's countries nulled."""
    s = read_landed(spark, folder, "store_details")
    return s.select("index", "store_code",
                    F.when(F.col("country_code").isin(*allowed),
                           F.col("country_code")).alias("country_code"))


def filter_time_period(spark: SparkSession, folder: str,
                       periods: tuple[str, ...] = cleaners.TIME_PERIODS) -> DataFrame:
    """Sale-time rows whose period is one of the known periods."""
    return read_landed(spark, folder, "date_times").filter(F.col("time_period").isin(*periods))


def filter_two_char_country(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Users whose country code has exactly n characters."""
    return read_landed(spark, folder, "legacy_users").filter(F.length("country_code") == n)


def repair_uk_country_code(spark: SparkSession, folder: str) -> DataFrame:
    """Users' country codes with GB forced for the United Kingdom."""
    u = read_landed(spark, folder, "legacy_users")
    return cleaners.repair_uk_country_code(u).select("index", "country", "country_code")


def validate_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's phone checked against their (repaired) country's rule."""
    u = cleaners.repair_uk_country_code(read_landed(spark, folder, "legacy_users"))
    valid = phone_is_valid(F.col("phone_number"), F.col("country_code"))
    return u.select("index", "country_code", valid.alias("phone_valid"),
                    F.when(valid, F.col("phone_number")).alias("phone_number"))


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """User birth and join dates parsed from many formats."""
    u = read_landed(spark, folder, "legacy_users")
    return u.select("index", parse_mixed_date(F.col("date_of_birth")).alias("date_of_birth"),
                    parse_mixed_date(F.col("join_date")).alias("join_date"))


def user_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Users with rows equal in every column, the row label included, collapsed."""
    return distinct_rows(read_landed(spark, folder, "legacy_users"))


def user_null_sentinels(spark: SparkSession, folder: str,
                        tokens: tuple[str, ...] = NULL_TEXT) -> DataFrame:
    """Users with every text cell equal to a sentinel nulled."""
    return null_sentinels(read_landed(spark, folder, "legacy_users"), tokens)


def user_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Users with no missing value in any column."""
    return drop_incomplete(null_sentinels(read_landed(spark, folder, "legacy_users")))


def web_store_exemption(spark: SparkSession, folder: str) -> DataFrame:
    """Complete store rows, plus the web store despite its missing location fields."""
    s = null_sentinels(read_landed(spark, folder, "store_details").drop("lat"), CSV_NULL_TOKENS)
    return cleaners.web_store_exemption(s)


# --- loads ----------------------------------------------------------------------------

load_users = loads.load_users
load_cards = loads.load_cards
load_stores = loads.load_stores
load_products = loads.load_products
load_orders = loads.load_orders
load_date_times = loads.load_date_times

# The same rows, with the warehouse table replaced where its checks pass. Reports use the
# plain loads above, which write nothing.
replace_users = warehouse.replace_from_source(loads.DIM_USERS)
replace_cards = warehouse.replace_from_source(loads.DIM_CARD_DETAILS)
replace_stores = warehouse.replace_from_source(loads.DIM_STORE_DETAILS)
replace_products = warehouse.replace_from_source(loads.DIM_PRODUCTS)
replace_orders = warehouse.replace_from_source(loads.ORDERS_TABLE)
replace_date_times = warehouse.replace_from_source(loads.DIM_DATE_TIMES)


# --- checks ---------------------------------------------------------------------------

def _loaded(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return loads.loaded_tables(loads.landed_sources(spark, folder))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Values per warehouse column that would not convert to its declared type."""
    cleaned = loads.cleaned_tables(loads.landed_sources(spark, folder))
    return constraints.conform_types(cleaned, WAREHOUSE_TABLES)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated primary keys of each warehouse table."""
    return constraints.primary_key_check(_loaded(spark, folder), WAREHOUSE_TABLES)


def _fk_job(column: str, dimension: str, source: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        orders = loads.load_orders(spark, folder)
        dim = loads.load_rows(loads.TABLES_BY_NAME[dimension], read_landed(spark, folder, source))
        return constraints.foreign_key_violations(orders, {dimension: dim}, column)
    job.__name__ = f"fk_{column}"
    job.__doc__ = f"Orders whose {column} is not in the cleaned {dimension} rows."
    return job


fk_card_number = _fk_job("card_number", "dim_card_details", "card_details")
fk_date_uuid = _fk_job("date_uuid", "dim_date_times", "date_times")
fk_product_code = _fk_job("product_code", "dim_products", "products")
fk_store_code = _fk_job("store_code", "dim_store_details", "store_details")
fk_user_uuid = _fk_job("user_uuid", "dim_users", "legacy_users")


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order breaking at least one foreign key, with a flag per broken key."""
    loaded = _loaded(spark, folder)
    return constraints.orphan_orders(loaded["orders_table"], loaded)


# --- reports --------------------------------------------------------------------------

def stores_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Number of the chain's stores per country."""
    return reports.stores_per_country(load_stores(spark, folder))


def busiest_localities(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    """Localities with at least `threshold` stores, most first."""
    return reports.busiest_localities(load_stores(spark, folder), threshold)


def staff_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Total staff per country, largest first."""
    return reports.staff_per_country(load_stores(spark, folder))


def top_sales_months(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """The k calendar months with the highest revenue."""
    return reports.top_sales_months(load_orders(spark, folder), load_date_times(spark, folder),
                                    load_products(spark, folder), k)


def top_sales_year_months(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k (year, month) pairs with the highest revenue."""
    return reports.top_sales_year_months(load_orders(spark, folder),
                                         load_date_times(spark, folder),
                                         load_products(spark, folder), k)


def monthly_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue for every (year, month)."""
    return reports.monthly_revenue_by_year(load_orders(spark, folder),
                                           load_date_times(spark, folder),
                                           load_products(spark, folder))


def sales_by_channel(spark: SparkSession, folder: str,
                     web_store_code: str = reports.WEB_STORE_CODE) -> DataFrame:
    """Sales and units through the web store and through the physical stores."""
    return reports.sales_by_channel(load_orders(spark, folder), web_store_code)


def store_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per store code."""
    return reports.store_revenue_totals(load_orders(spark, folder), load_products(spark, folder))


def revenue_by_country_store_type(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue for every (country, store type)."""
    return reports.revenue_by_country_store_type(
        load_orders(spark, folder), load_stores(spark, folder), load_products(spark, folder))


def country_sales_by_store_type(spark: SparkSession, folder: str,
                                country_code: str = "DE") -> DataFrame:
    """Revenue per store type within one country, smallest first."""
    return reports.country_sales_by_store_type(
        load_orders(spark, folder), load_stores(spark, folder), load_products(spark, folder),
        country_code)


def sales_share_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and share of all revenue per store type."""
    return reports.sales_share_by_store_type(
        load_orders(spark, folder), load_stores(spark, folder), load_products(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k users with the highest revenue."""
    return reports.top_customers_by_revenue(load_orders(spark, folder),
                                            load_products(spark, folder), k)


def sales_by_weight_class(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per product weight class."""
    return reports.sales_by_weight_class(load_orders(spark, folder), load_products(spark, folder))


def mean_sale_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the mean time between consecutive sales, longest first."""
    return reports.mean_sale_gap(load_date_times(spark, folder))


def mean_sale_gap_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the mean gap between sales by time of day only, longest first."""
    return reports.mean_sale_gap_legacy(load_date_times(spark, folder))


def sale_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale time, the gap to the next sale of its year in time-of-day order."""
    return reports.sale_gaps(load_date_times(spark, folder))


def sale_cadence(spark: SparkSession, folder: str,
                 excluded_years: tuple[str, ...] = reports.PARTIAL_YEARS, k: int = 5
                 ) -> DataFrame:
    """Average seconds between sales per year, for the k slowest full years."""
    return reports.sale_cadence(load_date_times(spark, folder), excluded_years, k)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per year of first purchase, how many customers buy again in each later year."""
    return customers.customer_retention(load_orders(spark, folder), load_date_times(spark, folder))


def customers_also_bought(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each product, the k other products that most of its customers also bought."""
    return customers.customers_also_bought(load_orders(spark, folder), k)


# --- quality ----------------------------------------------------------------------------

def cleaning_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and kept by each source's cleaning."""
    sources = loads.landed_sources(spark, folder)
    return quality.cleaning_yield(sources, loads.loaded_tables(sources))


def quarantine_rejected_orders(spark: SparkSession, folder: str,
                               warehouse_root: str | None = None,
                               reject_table: str = "orders_table_rejects") -> DataFrame:
    """Raw orders removed by cleaning, with the first rule removing each; written to a
    reject table and returned as read back from it."""
    rejected = quality.quarantine_rejected_orders(read_landed(spark, folder, "orders_table"))
    warehouse = Warehouse.of_session(spark, warehouse_root)
    warehouse.replace(reject_table, rejected, label=None)
    return warehouse.read(reject_table)


def _api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "store_api_responses")


def parse_store_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One store record per good landed API response."""
    stores, _failed = store_api.parse_store_responses(_api_responses(spark, folder))
    return stores


def failed_store_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Landed API responses that failed: store_number, status_code, fetched_at."""
    _stores, failed = store_api.parse_store_responses(_api_responses(spark, folder))
    return failed


def stores_from_api(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dim_store_details rows, unanswered stores) from landed API responses."""
    raw, unanswered = store_api.latest_store_rows(responses)
    cleaned = cleaners.clean_stores(raw, sentinels=NULL_TEXT)
    return constraints.conform(cleaned, loads.TABLES_BY_NAME["dim_store_details"]), unanswered


def load_stores_from_api(spark: SparkSession, folder: str) -> DataFrame:
    """dim_store_details rows built from the landed store API responses."""
    rows, _unanswered = stores_from_api(_api_responses(spark, folder))
    return rows


def replace_stores_from_api(spark: SparkSession, folder: str,
                            warehouse_root: str | None = None) -> DataFrame:
    """The same rows, with dim_store_details replaced where its checks pass.

    Store numbers that never answered well are listed in `dim_store_details__unanswered`.
    """
    store = Warehouse.of_session(spark, warehouse_root)
    raw, unanswered = store_api.latest_store_rows(_api_responses(spark, folder))
    store.replace("dim_store_details__unanswered", unanswered, label=None)
    _report, rows = warehouse.load_table(
        store, loads.DIM_STORE_DETAILS, raw, uuid.uuid4().hex,
        clean=lambda stores: cleaners.clean_stores(stores, sentinels=NULL_TEXT))
    return rows


def unanswered_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store numbers with no good API response, with their last status."""
    _rows, unanswered = stores_from_api(_api_responses(spark, folder))
    return unanswered


def store_source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Stores that differ between the CSV snapshot and the API."""
    return quality.store_source_differences(load_stores(spark, folder),
                                            load_stores_from_api(spark, folder))


# --- card statements --------------------------------------------------------------------

def _card_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "card_documents").withColumnRenamed("file_name", "path")


def card_document_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every table row of the PDF card statements, stacked by column name."""
    return stack_document_tables(_card_documents(spark, folder))


def replace_cards_from_documents(spark: SparkSession, folder: str,
                                 warehouse_root: str | None = None) -> DataFrame:
    """Card rows from the PDF statements, with dim_card_details replaced where its checks pass.

    Files that are not PDF documents are listed in `dim_card_details__skipped_documents`.
    """
    store = Warehouse.of_session(spark, warehouse_root)
    documents = _card_documents(spark, folder)
    is_pdf = F.startswith("content", F.lit(PDF_SIGNATURE))
    store.replace("dim_card_details__skipped_documents",
                  documents.where(~is_pdf).select("document_id", F.col("path").alias("file_name")),
                  label=None)
    # Written first, since the load reads its rows more than once.
    cards = warehouse.stage(store, "card-tables", stack_document_tables(documents.where(is_pdf), columns=loads.CARD_COLUMNS))
    _report, rows = warehouse.load_table(store, loads.DIM_CARD_DETAILS, cards, uuid.uuid4().hex)
    return rows


# --- warehouse ----------------------------------------------------------------------------

def sink_replace_table(spark: SparkSession, folder: str, warehouse_root: str | None = None,
                       target: str = "orders_table_replica", key: str | None = None
                       ) -> DataFrame:
    """Replace a warehouse table with the raw orders (without the row label); read back."""
    warehouse = Warehouse.of_session(spark, warehouse_root)
    warehouse.replace(target, read_landed(spark, folder, "orders_table"), key=key)
    return warehouse.read(target)


# Ad-hoc question over the warehouse tables: revenue and orders by continent and year.
WAREHOUSE_SQL_EXAMPLE = """
SELECT s.continent, d.year, COUNT(*) AS orders,
       CAST(ROUND(SUM(o.product_quantity * CAST(p.product_price_pounds AS DECIMAL(20,2))), 2)
            AS DOUBLE) AS revenue
FROM orders_table o
JOIN dim_store_details s ON o.store_code = s.store_code
JOIN dim_products p ON o.product_code = p.product_code
JOIN dim_date_times d ON o.date_uuid = d.date_uuid
GROUP BY s.continent, d.year
"""


def register_warehouse_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make each warehouse table queryable by name in Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def warehouse_sql(spark: SparkSession, folder: str, sql: str = WAREHOUSE_SQL_EXAMPLE,
                  args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the six warehouse tables built from `folder`."""
    register_warehouse_views(spark, _loaded(spark, folder))
    return spark.sql(sql, args=args)


def committed_tables(spark: SparkSession, warehouse_root: str | None = None
                     ) -> dict[str, DataFrame]:
    """The committed warehouse tables under `warehouse_root`, by name."""
    warehouse = Warehouse.of_session(spark, warehouse_root)
    return {t.name: warehouse.read(t.name) for t in WAREHOUSE_TABLES if warehouse.exists(t.name)}


def committed_warehouse_sql(spark: SparkSession, sql: str, warehouse_root: str | None = None,
                            args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the committed warehouse tables (no reload)."""
    register_warehouse_views(spark, committed_tables(spark, warehouse_root))
    return spark.sql(sql, args=args)


def build_warehouse(spark: SparkSession, folder: str, warehouse_root: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Load, check and replace the six warehouse tables; report per table."""
    return warehouse.build_warehouse_job(spark, folder, warehouse_root, run_id)


# The business reports exported as CSV files, with their money columns and the tables they read.
_STORES, _ORDERS, _PRODUCTS, _DATES = "dim_store_details", "orders_table", "dim_products", "dim_date_times"
EXPORTED_REPORTS = (
    ("stores_per_country", (), (_STORES,)),
    ("busiest_localities", (), (_STORES,)),
    ("top_sales_months", ("total_sales",), (_ORDERS, _DATES, _PRODUCTS)),
    ("sales_by_channel", (), (_ORDERS,)),
    ("sales_share_by_store_type", ("total_sales", "percentage_total(%)"), (_ORDERS, _STORES, _PRODUCTS)),
    ("top_sales_year_months", ("total_sales",), (_ORDERS, _DATES, _PRODUCTS)),
    ("staff_per_country", (), (_STORES,)),
    ("country_sales_by_store_type", ("total_sales",), (_ORDERS, _STORES, _PRODUCTS)),
    ("mean_sale_gap", (), (_DATES,)),
    ("sale_cadence", (), (_DATES,)),
)


def export_reports_csv(spark: SparkSession, folder: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Write each business report as a quoted CSV file; one row per report with the
    number of data lines written."""
    store = Warehouse.of_session(spark)
    out_dir = out_dir or f"{store.root}/reports/{Warehouse.new_version()}"
    tables = {}  # cleaned once for all reports
    for name in (_STORES, _ORDERS, _PRODUCTS, _DATES):
        table = loads.TABLES_BY_NAME[name]
        alone, sharing = warehouse.stage_cleaned(store, table, read_landed(spark, folder, table.source))
        tables[name] = constraints.conform(alone.union(sharing), table)
    counts = []
    for name, money, sources in EXPORTED_REPORTS:
        path = f"{out_dir}/{name}"
        write_report_csv(getattr(reports, name)(*[tables[s] for s in sources]), path, money)
        lines = (spark.read.option("header", True).option("multiLine", True)
                 .option("escape", '"').csv(path).count())
        counts.append((name, lines))
    return spark.createDataFrame(counts, "report string, row_count long")
