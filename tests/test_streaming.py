"""Streaming jobs equal their batch counterparts, across batches and a restart."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tests.rows import ORDERS, UUID_A, order
from tests.test_sources import body
from tillroll.operators.cleaners import clean_orders
from tillroll.plans.constraints import conform
from tillroll.plans.reports import sales_by_channel
from tillroll.schemas import ORDERS_TABLE
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.store_api import RESPONSE_SCHEMA
from tillroll.streaming.channel import channel_totals, stream_sales_by_channel
from tillroll.streaming.stores import upsert_stores_from_api_stream


def made_up_orders():
    rows = [order(i, i, store="WEB-1388012W" if i % 4 == 0 else "ST-1", qty=i % 5 + 1)
            for i in range(30)]
    rows += [order(3, 3, store="ST-1", qty=4)] * 3 + [order(31, 31, store="NULL"),
                                                      order(32, 32, uuid=UUID_A.upper())]
    return rows


def arrive(spark, rows, schema, path, files):
    spark.createDataFrame(rows, schema).repartition(files).write.mode("append").parquet(path)


def test_streamed_channel_totals_equal_the_batch_report(spark, scratch_dir):
    rows = made_up_orders()
    src, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/ckpt"
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    schema = spark.createDataFrame([], ORDERS).schema
    assert [r.numbers_of_sales for r in channel_totals(wh, "totals").collect()] == [0, 0]
    arrive(spark, rows[:18], ORDERS, src, 2)
    stream_sales_by_channel(spark, src, schema, wh, ckpt, table="totals",
                            files_per_batch=1).awaitTermination()
    arrive(spark, rows[12:], ORDERS, src, 2)
    stream_sales_by_channel(spark, src, schema, wh, ckpt, table="totals",
                            files_per_batch=1).awaitTermination()
    expected = sales_by_channel(clean_orders(spark.createDataFrame(rows, ORDERS)))
    assert [tuple(r) for r in channel_totals(wh, "totals").collect()] == \
        [tuple(r) for r in expected.collect()]


def test_store_upserts_keep_the_newest_fetch_whatever_the_arrival_order(spark, scratch_dir):
    # Made-up API responses; the newer fetch of store 1 arrives before the older one.
    t = pd.Timestamp("2023-05-14 09:00:00")
    newer = [(1, 200, body(1, "ST-1", "20"), t + pd.Timedelta(hours=1)), (2, 500, None, t)]
    older = [(1, 200, body(1, "ST-1", "5"), t), (2, 200, body(2, "ST-2"), t),
             (3, 200, body(3, "ST-3")[:30], t)]
    src, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/ckpt"
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    for batch in (newer, older):
        spark.createDataFrame(pd.DataFrame(batch, columns=[
            "store_number", "status_code", "body", "fetched_at"])).select(
            *[F.col(c).cast(t_) for c, t_ in [("store_number", "long"), ("status_code", "int"),
                                                ("body", "string"), ("fetched_at", "timestamp")]]
        ).coalesce(1).write.mode("append").parquet(src)
        upsert_stores_from_api_stream(spark, src, wh, ckpt, files_per_batch=1).awaitTermination()
    got = {r.store_code: r.staff_numbers for r in wh.read("dim_store_details_api").collect()}
    assert got == {"ST-1": 20, "ST-2": 9}
    assert RESPONSE_SCHEMA.startswith("store_number long")
