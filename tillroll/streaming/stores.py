"""Store API responses merged into the store table as they land.

The held state is the latest good response per store number. Each micro-batch's good
responses are merged into it, the later fetched_at winning, so a response arriving
after a newer one for the same store changes nothing and the result does not depend on
arrival order. Merging is idempotent, so a batch replayed after a restart is harmless.
The cleaned store table is rebuilt from the merged state after each batch; the chain's
stores are a small, bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.nulls import NULL_TEXT
from tillroll.operators.cleaners import clean_stores
from tillroll.plans.constraints import conform
from tillroll.schemas import DIM_STORE_DETAILS
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.store_api import RESPONSE_SCHEMA, STORE_RECORD, good_response

LATEST_SCHEMA = f"store_number long, fetched_at timestamp, record {STORE_RECORD}"


def merge_latest(held: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest good response per store number, from the held state and new responses."""
    fresh = (responses.filter(good_response(responses, require_store_code=True))
                      .select("store_number", "fetched_at",
                              F.from_json("body", STORE_RECORD).alias("record")))
    both = held.unionByName(fresh)
    return (both.groupBy("store_number")
                .agg(F.max_by(F.struct("fetched_at", "record"), "fetched_at").alias("_l"))
                .select("store_number", "_l.fetched_at", "_l.record"))


def stores_from_latest(latest: DataFrame) -> DataFrame:
    """dim_store_details rows from the latest responses, cleaned as the snapshot is."""
    return conform(clean_stores(latest.select("record.*"), sentinels=NULL_TEXT),
                   DIM_STORE_DETAILS)


def upsert_stores_from_api_stream(spark: SparkSession, source_dir: str,
                                  warehouse: Warehouse, checkpoint_dir: str,
                                  state_table: str = "store_api_latest",
                                  store_table: str = "dim_store_details_api",
                                  files_per_batch: int | None = None,
                                  available_now: bool = True) -> StreamingQuery:
    """Merge the responses landing in `source_dir` into the store table, batch by batch."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    responses = reader.parquet(source_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held = (warehouse.read(state_table) if warehouse.exists(state_table)
                else session.createDataFrame([], LATEST_SCHEMA))
        warehouse.replace(state_table, merge_latest(held, batch))
        warehouse.replace(store_table, stores_from_latest(warehouse.read(state_table)))

    writer = responses.writeStream.foreachBatch(apply).option("checkpointLocation",
                                                              checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
