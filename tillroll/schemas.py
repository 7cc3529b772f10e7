"""The warehouse star schema: each table's source, primary key and declared column types."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table: its name, the raw source table, its key and its typed columns.

    `types` lists (column, declared type) in the warehouse's own type names: varchar(n),
    smallint, bigint, float, date, bool, uuid and time. Columns not listed keep their
    cleaned type.
    """

    name: str
    source: str
    key: str
    types: tuple[tuple[str, str], ...]


DIM_USERS = WarehouseTable("dim_users", "legacy_users", "user_uuid", (
    ("first_name", "varchar(255)"), ("last_name", "varchar(255)"),
    ("country_code", "varchar(255)"), ("date_of_birth", "date"), ("join_date", "date"),
    ("user_uuid", "uuid"),
))

DIM_CARD_DETAILS = WarehouseTable("dim_card_details", "card_details", "card_number", (
    ("card_number", "varchar(25)"), ("expiry_date", "varchar(5)"),
    ("date_payment_confirmed", "date"),
))

DIM_STORE_DETAILS = WarehouseTable("dim_store_details", "store_details", "store_code", (
    ("longitude", "float"), ("latitude", "float"), ("locality", "varchar(255)"),
    ("store_type", "varchar(255)"), ("continent", "varchar(255)"),
    ("store_code", "varchar(12)"), ("staff_numbers", "smallint"), ("opening_date", "date"),
    ("country_code", "varchar(2)"),
))

DIM_PRODUCTS = WarehouseTable("dim_products", "products", "product_code", (
    ("product_price_pounds", "float"), ("weight_kg", "float"), ("ean", "varchar(17)"),
    ("product_code", "varchar(11)"), ("date_added", "date"), ("uuid", "uuid"),
    ("still_available", "bool"), ("weight_class", "varchar(14)"),
))

ORDERS_TABLE = WarehouseTable("orders_table", "orders_table", "order_id", (
    ("order_id", "bigint"), ("date_uuid", "uuid"), ("user_uuid", "uuid"),
    ("card_number", "varchar(19)"), ("store_code", "varchar(12)"),
    ("product_code", "varchar(11)"), ("product_quantity", "smallint"),
))

DIM_DATE_TIMES = WarehouseTable("dim_date_times", "date_times", "date_uuid", (
    ("timestamp", "time"), ("month", "varchar(2)"), ("day", "varchar(2)"),
    ("year", "varchar(4)"), ("time_period", "varchar(10)"), ("date_uuid", "uuid"),
))

# In load order: dimensions first, then the fact table, then sale times.
WAREHOUSE_TABLES = (DIM_USERS, DIM_CARD_DETAILS, DIM_STORE_DETAILS, DIM_PRODUCTS,
                    ORDERS_TABLE, DIM_DATE_TIMES)

# Raw source tables, as the loads receive them.
SOURCE_TABLES = ("legacy_users", "card_details", "store_details", "products", "orders_table",
                 "date_times")

# The fact table's foreign keys: (column, dimension table, compare case-insensitively).
FOREIGN_KEYS = (
    ("date_uuid", "dim_date_times", True),
    ("user_uuid", "dim_users", True),
    ("card_number", "dim_card_details", False),
    ("store_code", "dim_store_details", False),
    ("product_code", "dim_products", False),
)
