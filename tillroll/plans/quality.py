"""Data-quality jobs: cleaning yield, rejected orders, and store-source reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ids import is_canonical_uuid
from tillroll.functions.nulls import NULL_TEXT, null_if_sentinel
from tillroll.operators.cleaners import ORDER_JUNK_COLUMNS
from tillroll.schemas import WAREHOUSE_TABLES


def cleaning_yield(sources: Mapping[str, DataFrame], loaded: Mapping[str, DataFrame]
                   ) -> DataFrame:
    """Rows read and rows kept per source table, counted in one job."""
    parts = None
    for table in WAREHOUSE_TABLES:
        rows_in = sources[table.source].select(F.lit(table.source).alias("table_name"),
                                               F.lit(1).alias("_in"), F.lit(0).alias("_out"))
        rows_out = loaded[table.name].select(F.lit(table.source).alias("table_name"),
                                             F.lit(0).alias("_in"), F.lit(1).alias("_out"))
        part = rows_in.unionByName(rows_out)
        parts = part if parts is None else parts.unionByName(part)
    counts = parts.groupBy("table_name").agg(F.sum("_in").cast("long").alias("rows_in"),
                                             F.sum("_out").cast("long").alias("rows_out"))
    return counts.select("table_name", "rows_in", "rows_out",
                         F.greatest(F.col("rows_in") - F.col("rows_out"), F.lit(0))
                         .alias("rows_removed"))


ORDER_COLUMNS = ("level_0", "index", "date_uuid", "user_uuid", "card_number", "store_code",
                 "product_code", "product_quantity")


def quarantine_rejected_orders(raw_orders: DataFrame, uuid_version: int = 4) -> DataFrame:
    """Every raw order row the orders cleaning removes, with the first rule removing it.

    Rows equal in every kept column (the text NULL equal to null) form a group; all
    but one of a group are 'duplicate'. The remaining row is 'incomplete' when a kept
    column is missing, else 'bad_user_uuid' when the user id is not canonical, else it
    is loaded and not reported.

    A group may hold a large share of all rows, so it is never gathered in one task:
    copies are counted per (group, input partition), a window over those small
    counts picks the one kept copy (the smallest raw spelling, so the choice does not
    depend on partitioning), and the duplicates are re-emitted from each partition's
    count.
    """
    text_cols = [c for c in ORDER_COLUMNS if dict(raw_orders.dtypes)[c] == "string"]
    keys = [null_if_sentinel(F.col(c), NULL_TEXT).alias(f"_k_{c}") if c in text_cols
            else F.col(c).alias(f"_k_{c}") for c in ORDER_COLUMNS]
    key_names = [f"_k_{c}" for c in ORDER_COLUMNS]
    chunks = (raw_orders.drop(*ORDER_JUNK_COLUMNS)
              .select(*ORDER_COLUMNS, *keys, F.spark_partition_id().alias("_part"))
              .groupBy(*key_names, *ORDER_COLUMNS, "_part")
              .agg(F.count(F.lit(1)).alias("_copies")))
    first = Window.partitionBy(*key_names).orderBy(
        *[F.col(c).asc_nulls_first() for c in ORDER_COLUMNS], "_part")
    chunks = chunks.withColumn("_keeps", F.row_number().over(first) == 1)

    complete = F.lit(True)
    for name in key_names:
        complete = complete & F.col(name).isNotNull()
    reason = (F.when(~complete, F.lit("incomplete"))
               .when(~F.coalesce(is_canonical_uuid(F.col("_k_user_uuid"), uuid_version),
                                 F.lit(False)), F.lit("bad_user_uuid")))
    kept_row = (chunks.filter(F.col("_keeps"))
                      .select(*ORDER_COLUMNS, reason.alias("reason"))
                      .filter(F.col("reason").isNotNull()))
    duplicates = F.col("_copies") - F.when(F.col("_keeps"), 1).otherwise(0)
    repeated = (chunks.filter(duplicates > 0)
                      .select(*ORDER_COLUMNS,
                              F.explode(F.sequence(F.lit(1), duplicates.cast("int")))
                              .alias("_i"))
                      .select(*ORDER_COLUMNS, F.lit("duplicate").alias("reason")))
    return kept_row.unionByName(repeated)


STORE_COMPARED = ("address", "longitude", "locality", "staff_numbers", "opening_date",
                  "store_type", "latitude", "country_code", "continent")


def store_source_differences(snapshot: DataFrame, api: DataFrame) -> DataFrame:
    """Stores in only one source, or in both with a differing cleaned column."""
    cols = sorted(STORE_COMPARED)
    s = snapshot.select("store_code", F.struct(*cols).alias("s"), F.lit(True).alias("in_snapshot"))
    a = api.select("store_code", F.struct(*cols).alias("a"), F.lit(True).alias("in_api"))
    joined = s.join(a, "store_code", "full")
    both = F.col("in_snapshot").isNotNull() & F.col("in_api").isNotNull()
    differing = F.filter(
        F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull())
    return (joined.select("store_code",
                          F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
                          F.coalesce("in_api", F.lit(False)).alias("in_api"),
                          F.when(both, differing).otherwise(F.array().cast("array<string>"))
                          .alias("differing_columns"))
                  .filter(~(F.col("in_snapshot") & F.col("in_api"))
                          | (F.size("differing_columns") > 0)))
