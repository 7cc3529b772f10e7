"""What changed: between two versions of a warehouse table, and in each store's record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.nulls import NULL_TEXT
from tillroll.operators.cleaners import clean_stores
from tillroll.operators.in_time import with_previous
from tillroll.plans.constraints import conform
from tillroll.plans.warehouse import stage
from tillroll.schemas import DIM_STORE_DETAILS
from tillroll.sinks.warehouse import Commit, Warehouse
from tillroll.sources.landing import read_landed
from tillroll.sources.store_api import STORE_RECORD, good_response


def version_changes(warehouse: Warehouse, name: str, key: str, before: Commit, after: Commit) -> DataFrame:
    """Contents that two committed versions of a table hold in different numbers.

    One row per distinct content, with copies_before, copies_after and change: `added` if the
    old version has no row of this `key` (which must not be null), `removed` if the new one has
    none, else `changed`. Repeated rows are merged before the shuffle.
    """
    sides = [warehouse.read_version(name, commit).withColumns({"_old": F.lit(old), "_new": F.lit(1 - old)})
             for commit, old in ((before, 1), (after, 0))]
    columns = sides[0].columns[:-2]
    counts = stage(warehouse, f"{name}-copies", sides[0].unionByName(sides[1]).groupBy(*columns).agg(
        F.sum("_old").alias("copies_before"), F.sum("_new").alias("copies_after")))
    differing = counts.where("copies_before != copies_after")
    present = (counts.join(differing.select(key).distinct(), key, "left_semi").groupBy(key)
               .agg(F.max("copies_before").alias("_before"), F.max("copies_after").alias("_after")))
    change = F.when(F.col("_before") == 0, "added").when(F.col("_after") == 0, "removed").otherwise("changed")
    return differing.join(present, key).select(*columns, change.alias("change"), "copies_before", "copies_after")


def store_versions(responses: DataFrame) -> DataFrame:
    """Every state of each store's cleaned record, with the time from and until it was valid.

    responses: store_number, status_code, body, fetched_at. Only good responses count. One that
    cleaning drops ends the state before it and begins none. valid_to is null while a state holds.
    """
    good = responses.where(good_response(responses, require_store_code=True)).select(
        "store_number", "fetched_at", F.from_json("body", STORE_RECORD).alias("_r")).select(
        "store_number", "fetched_at", "_r.*")
    cleaned = conform(clean_stores(good, sentinels=NULL_TEXT), DIM_STORE_DETAILS)
    columns = [c for c in cleaned.columns if c not in ("store_number", "fetched_at")]
    seen = good.select("store_number", "fetched_at").distinct().join(
        cleaned.select("store_number", "fetched_at", F.struct(*columns).alias("state")),
        ["store_number", "fetched_at"], "left")
    changes = with_previous(seen, "store_number", ["fetched_at", "state"], F.to_date("fetched_at")).where(
        "previous is null or not state <=> previous.state")
    until = F.lead("fetched_at").over(Window.partitionBy("store_number").orderBy("fetched_at"))
    return (changes.withColumn("valid_to", until).where("state is not null")
            .select("store_number", F.col("fetched_at").alias("valid_from"), "valid_to", "state.*"))


def store_history(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the history of all stores from their landed API responses, and read it back."""
    warehouse = Warehouse.of_session(spark, warehouse_root)
    warehouse.replace("store_history", store_versions(read_landed(spark, folder, "store_api_responses")), label=None)
    return warehouse.read("store_history")
