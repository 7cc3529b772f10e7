"""A warehouse in which every declared type and key holds, and the wide sales table on it.

The plain loads keep a table's old content when any row breaks a check. Here the rows that
break one are set aside instead, each with its reason, and the rest replaces the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.plans.constraints import ORPHAN_FLAGS, conform, orphan_orders, type_violation_rows
from tillroll.plans.loads import clean_source, landed_sources
from tillroll.plans.reports import MONEY
from tillroll.plans.warehouse import split_by_key, stage
from tillroll.schemas import FOREIGN_KEYS, ORDERS_TABLE, WAREHOUSE_TABLES, WarehouseTable
from tillroll.sinks.warehouse import Warehouse

ENFORCEMENT_SCHEMA = ("table_name string, rows_in long, copies_merged long, type_rejects long, "
                      "key_rejects long, fk_rejects long, rows_written long")


def _comparable(column: str, ignore_case: bool) -> Column:
    return F.lower(column) if ignore_case else F.col(column)


def judge_rows(warehouse: Warehouse, table: WarehouseTable, raw: DataFrame) -> DataFrame:
    """Distinct rows of `table` with `_copies` (rows merged into each) and `_reason`.

    The reason is `type` for a row with a value that does not fit its declared type, else
    `key` for a null primary key or one shared with another row of fitting types, else null.
    Only rows that share a key are compared; of these, keys are counted before they meet the
    rows again, so a key that many rows share is merged by partial aggregation.
    """
    def typed(rows: DataFrame, unique: bool) -> DataFrame:
        cleaned = clean_source(table, rows, unique)
        return conform(cleaned.withColumn("_misfit", type_violation_rows(cleaned, table)), table)

    alone, sharing = split_by_key(warehouse, table, raw)
    alone, sharing = typed(alone, True), typed(sharing, False)
    merged = stage(warehouse, f"{table.name}-distinct",
                   sharing.groupBy(*sharing.columns).agg(F.count(F.lit(1)).alias("_copies")))
    key = _comparable(table.key, dict(table.types)[table.key] == "uuid")
    repeated = (merged.where("not _misfit").groupBy(key.alias("_repeated")).count()
                      .where("count > 1").select("_repeated"))
    rows = alone.withColumns({"_copies": F.lit(1).cast("long"), "_repeated": F.lit(False)}).union(
        merged.join(repeated, key == F.col("_repeated"), "left")
              .withColumn("_repeated", F.col("_repeated").isNotNull()))
    reason = F.when(F.col("_misfit"), "type").when(F.col(table.key).isNull() | F.col("_repeated"), "key")
    return rows.withColumn("_reason", reason).drop("_misfit", "_repeated")


def accepted(judged: DataFrame) -> DataFrame:
    """The rows that nothing speaks against, in the table's own columns."""
    return judged.where("_reason is null").drop("_copies", "_reason")


def judge_references(judged: Mapping[str, DataFrame]) -> DataFrame:
    """Judged orders, with `foreign key: <columns>` where an accepted order misses a row."""
    rows = {name: accepted(table) for name, table in judged.items()}
    missing = F.concat_ws(", ", *[F.when(F.col(flag), column) for column, flag in ORPHAN_FLAGS])
    orphans = orphan_orders(rows[ORDERS_TABLE.name], rows).select(
        F.col("order_id").alias("_orphan"), F.concat(F.lit("foreign key: "), missing).alias("_missing"))
    orders = judged[ORDERS_TABLE.name]
    same = orders["_reason"].isNull() & (orders["order_id"] == orphans["_orphan"])
    return (orders.join(orphans, same, "left")
                  .withColumn("_reason", F.coalesce("_reason", "_missing")).drop("_orphan", "_missing"))


def enforce_star_schema(spark: SparkSession, folder: str, warehouse_root: str | None = None
                        ) -> DataFrame:
    """Replace the six warehouse tables by rows that keep every type, primary and foreign key.

    Rows set aside are written to `<table>__set_aside` with their reason. Returns one row per
    table: rows_in = copies_merged + type_rejects + key_rejects + fk_rejects + rows_written.
    """
    warehouse = Warehouse.of_session(spark, warehouse_root)
    sources = landed_sources(spark, folder)
    judged = {t.name: judge_rows(warehouse, t, sources[t.source]) for t in WAREHOUSE_TABLES}
    for t in WAREHOUSE_TABLES:
        if t is not ORDERS_TABLE:  # read for the keys, both tables and the counts
            judged[t.name] = stage(warehouse, f"{t.name}-judged", judged[t.name])
    judged[ORDERS_TABLE.name] = stage(warehouse, "orders-references", judge_references(judged))
    report = []
    for name, rows in judged.items():
        warehouse.replace(name, accepted(rows), label=None)
        warehouse.replace(f"{name}__set_aside", rows.where("_reason is not null")
                          .withColumnRenamed("_reason", "reason").drop("_copies"), label=None)
        counts = rows.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)), F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)),
            F.count_if(F.col("_reason") == "type"), F.count_if(F.col("_reason") == "key"),
            F.count_if(F.col("_reason").startswith("foreign key")), F.count_if(F.col("_reason").isNull()))
        report.append((name, *counts.first()))
    return spark.createDataFrame(report, ENFORCEMENT_SCHEMA)


def wide_sales(tables: Mapping[str, DataFrame], *more: str) -> DataFrame:
    """Every order with the attributes of its sale time, customer, card, store and product.

    Dimension keys must be unique. Attributes of a missing dimension row are null; those of a
    dimension that `tables` lacks are left out. `more` names further columns of the orders.
    """
    attributes = {
        "dim_date_times": [parse_date(F.concat_ws("-", "year", "month", "day")).alias("sale_date"),
                           F.col("timestamp").alias("sale_time"), F.col("time_period")],
        "dim_users": [F.col("country_code").alias("user_country_code")],
        "dim_card_details": [F.col("card_provider")],
        "dim_store_details": [F.col("store_type"), F.col("country_code").alias("store_country_code")],
        "dim_products": [F.col("product_name"), F.col("category"),
                         F.col("product_price_pounds").alias("unit_price")],
    }
    sales = tables[ORDERS_TABLE.name]
    for column, dimension, ignore_case in FOREIGN_KEYS:
        if dimension in tables:
            found = tables[dimension].select(_comparable(column, ignore_case).alias("_key"),
                                             *attributes[dimension])
            sales = sales.join(found, _comparable(column, ignore_case) == F.col("_key"), "left").drop("_key")
    if "unit_price" in sales.columns:
        revenue = F.col("unit_price").try_cast(MONEY) * F.col("product_quantity")
        sales = sales.withColumn("revenue", revenue.cast("double"))
    names = ("order_id", "sale_date", "sale_time", "time_period", "user_uuid", "user_country_code",
             "card_provider", "store_code", "store_type", "store_country_code", "product_code",
             "product_name", "category", "product_quantity", "unit_price", "revenue", *more)
    return sales.select([name for name in names if name in sales.columns])


def landed_sales(spark: SparkSession, folder: str, dimensions: Sequence[str], *more: str) -> DataFrame:
    """The wide sales of the landed tables, with the attributes of `dimensions` only."""
    warehouse = Warehouse.of_session(spark)
    sources = landed_sources(spark, folder)
    return wide_sales({t.name: accepted(judge_rows(warehouse, t, sources[t.source]))
                       for t in WAREHOUSE_TABLES if t.name in (ORDERS_TABLE.name, *dimensions)}, *more)


def sales_mart(spark: SparkSession, folder: str, warehouse_root: str | None = None,
               name: str = "sales_mart") -> DataFrame:
    """Write the wide sales table, split by year and month of sale, and read it back.

    It holds all orders of fitting types and unique ids, those with missing dimension rows too.
    """
    warehouse = Warehouse.of_session(spark, warehouse_root)
    sources = landed_sources(spark, folder)
    sales = wide_sales({t.name: accepted(judge_rows(warehouse, t, sources[t.source]))
                        for t in WAREHOUSE_TABLES})
    split = sales.withColumns({"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")})
    # Rebalancing gives each month few files, yet splits a month too large for one task.
    warehouse.replace(name, split.hint("rebalance", "sale_year", "sale_month"), label=None,
                      partition_by=("sale_year", "sale_month"))
    return warehouse.read(name).select(sales.columns)
