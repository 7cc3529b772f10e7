"""The six warehouse loads: raw source rows -> cleaned rows -> warehouse-typed rows.

`clean_source` gives the cleaned rows before type conversion (what the type check
inspects); `load_rows` adds the conversion. Both are lazy plans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import strip_leading_marks
from tillroll.operators.cleaners import (
    clean_cards,
    clean_date_times,
    clean_orders,
    clean_products,
    clean_stores,
    clean_users,
)
from tillroll.plans.constraints import conform
from tillroll.schemas import (
    DIM_CARD_DETAILS,
    DIM_DATE_TIMES,
    DIM_PRODUCTS,
    DIM_STORE_DETAILS,
    DIM_USERS,
    ORDERS_TABLE,
    WAREHOUSE_TABLES,
    WarehouseTable,
)
from tillroll.sources.documents import Extractor, read_document_tables, ruled_tables
from tillroll.sources.landing import read_landed

CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    DIM_USERS.name: clean_users,
    DIM_CARD_DETAILS.name: clean_cards,
    DIM_STORE_DETAILS.name: clean_stores,
    DIM_PRODUCTS.name: clean_products,
    ORDERS_TABLE.name: clean_orders,
    DIM_DATE_TIMES.name: clean_date_times,
}

TABLES_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}


def clean_source(table: WarehouseTable, raw: DataFrame, unique: bool = False) -> DataFrame:
    """Cleaned rows of `table` from its raw source rows, before type conversion.

    With `unique`, the raw rows are known to hold no copies.
    """
    return CLEANERS[table.name](raw, unique=unique)


def source_key_hash(table: WarehouseTable) -> Column:
    """A number that raw rows of `table` have in common if they hold the same primary key.

    Case and leading marks of a key are ignored, as cleaning and key checks do, so rows with
    a number of their own share neither their key nor all of their values with another row.
    """
    key = "level_0" if table is ORDERS_TABLE else table.key
    return F.xxhash64(F.lower(strip_leading_marks(F.col(key).cast("string"))))


def load_rows(table: WarehouseTable, raw: DataFrame) -> DataFrame:
    """Warehouse-typed rows of `table` from its raw source rows."""
    return conform(clean_source(table, raw), table)


def landed_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw source tables landed under `folder`, by source name."""
    return {t.source: read_landed(spark, folder, t.source) for t in WAREHOUSE_TABLES}


def cleaned_tables(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleaned (pre-conversion) rows of every warehouse table, by warehouse name."""
    return {t.name: clean_source(t, sources[t.source]) for t in WAREHOUSE_TABLES}


def loaded_tables(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Warehouse-typed rows of every warehouse table, by warehouse name."""
    return {t.name: load_rows(t, sources[t.source]) for t in WAREHOUSE_TABLES}


def _loader(table: WarehouseTable) -> Callable[[SparkSession, str], DataFrame]:
    def load(spark: SparkSession, folder: str) -> DataFrame:
        return load_rows(table, read_landed(spark, folder, table.source))
    load.__name__ = f"load_{table.name}"
    load.__doc__ = f"Rows of {table.name} built from the landed {table.source} table in `folder`."
    return load


load_users = _loader(DIM_USERS)
load_cards = _loader(DIM_CARD_DETAILS)
load_stores = _loader(DIM_STORE_DETAILS)
load_products = _loader(DIM_PRODUCTS)
load_orders = _loader(ORDERS_TABLE)
load_date_times = _loader(DIM_DATE_TIMES)


# Tables that the operational database holds, with the numeric column that splits a
# parallel read into ranges.
DATABASE_TABLES = {"legacy_users": "index", "orders_table": "level_0"}


def load_from_database(spark: SparkSession, table: WarehouseTable, url: str, namespace: str,
                       properties: Mapping[str, str] | None = None, num_partitions: int = 8,
                       push_down: bool = True) -> DataFrame:
    """Warehouse rows of `table` read from its operational database table.

    The database's table list is checked first (an unlisted source raises ValueError),
    then the table is read in `num_partitions` ranges of its row-number column.
    """
    from tillroll.sources.jdbc import read_table

    if table.source not in DATABASE_TABLES:
        raise ValueError(f"{table.source} is not a database table")
    raw = read_table(spark, url, table.source, namespace,
                     partition_column=DATABASE_TABLES[table.source],
                     num_partitions=num_partitions, properties=properties,
                     push_down=push_down)
    return load_rows(table, raw)


CARD_COLUMNS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]


def load_cards_from_documents(spark: SparkSession, path: str, extractor: Extractor = ruled_tables
                              ) -> DataFrame:
    """dim_card_details rows from the card tables of the document files matching `path`."""
    return load_rows(DIM_CARD_DETAILS, read_document_tables(spark, path, extractor, CARD_COLUMNS))
