"""Web-versus-offline sales totals kept up to date as orders arrive.

Each micro-batch of cleaned (and stream-de-duplicated) orders is reduced by a
distributed aggregate to one row of partial totals, which is added to the held totals, stored as a warehouse table together with
the id of the last batch applied. A batch replayed after a restart carries an id not
above the stored one and is skipped, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.plans.reports import WEB_STORE_CODE, channel_rows
from tillroll.sinks.warehouse import Warehouse
from tillroll.streaming.loads import clean_order_stream, read_arrivals

TOTALS_SCHEMA = "web_n long, web_units long, off_n long, off_units long, batch_id long"


def _batch_totals(orders: DataFrame, web_store_code: str) -> DataFrame:
    store, qty = F.col("store_code"), F.col("product_quantity")
    web, offline = store == web_store_code, store != web_store_code
    return orders.agg(
        F.count_if(web).cast("long").alias("web_n"),
        F.sum(F.when(web, qty)).cast("long").alias("web_units"),
        F.count_if(offline).cast("long").alias("off_n"),
        F.sum(F.when(offline, qty)).cast("long").alias("off_units"))


def _add_units(a: int | None, b: int | None) -> int | None:
    """Sum of two nullable unit totals, null only when both are null."""
    return None if a is None and b is None else (a or 0) + (b or 0)


def channel_totals(warehouse: Warehouse, table: str) -> DataFrame:
    """The two channel rows from the held totals (zero sales before any batch)."""
    if warehouse.exists(table):
        return channel_rows(warehouse.read(table))
    empty = warehouse.spark.createDataFrame([(0, None, 0, None, -1)], TOTALS_SCHEMA)
    return channel_rows(empty)


def stream_sales_by_channel(spark: SparkSession, source_dir: str, schema: StructType,
                            warehouse: Warehouse, checkpoint_dir: str,
                            table: str = "sales_by_channel_totals",
                            web_store_code: str = WEB_STORE_CODE,
                            files_per_batch: int | None = None, available_now: bool = True
                            ) -> StreamingQuery:
    """Maintain the channel totals over the orders arriving in `source_dir`."""
    orders = clean_order_stream(read_arrivals(spark, source_dir, schema, files_per_batch))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held = warehouse.read(table).first() if warehouse.exists(table) else None
        if held is not None and held["batch_id"] >= batch_id:
            return
        delta = _batch_totals(batch, web_store_code).first()
        start = held.asDict() if held is not None else {
            "web_n": 0, "web_units": None, "off_n": 0, "off_units": None}
        merged = (start["web_n"] + delta["web_n"],
                  _add_units(start["web_units"], delta["web_units"]),
                  start["off_n"] + delta["off_n"],
                  _add_units(start["off_units"], delta["off_units"]), batch_id)
        warehouse.replace(table, session.createDataFrame([merged], TOTALS_SCHEMA))

    writer = (orders.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
