"""Joins of rows by their place in time: the row before, and rows near each other.

Both cut time into buckets, so that a key holding a large share of all rows is spread over
many tasks instead of being sorted or paired in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def instant_seconds(date: str, time: str) -> Column:
    """Seconds since 1970 of a date and a time of day HH:MM:SS, as written; null if either is bad."""
    parts = F.split(time, ":")
    return (F.unix_date(date).cast("long") * 86_400 + parts.getItem(0).try_cast("int") * 3600
            + parts.getItem(1).try_cast("int") * 60 + parts.getItem(2).try_cast("int"))


def with_previous(df: DataFrame, key: str, order: Sequence[str], bucket: Column) -> DataFrame:
    """Add `previous`, the values of `order` in the row directly before, by `order`, of the same key.

    `order` tells all rows of a key apart, and `bucket` must not fall as they go on. Rows are
    sorted within each bucket; what a bucket ends with is carried over to the key's next one,
    by way of one row per key and bucket. The first row of a key gets null.
    """
    row = F.struct(*order)
    cut = df.withColumn("_bucket", bucket)
    inside = cut.withColumn("_before", F.lag(row).over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    ends = cut.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_at")).agg(F.max(row).alias("_end"))
    carried = ends.withColumn("_end", F.lag("_end").over(Window.partitionBy("_key").orderBy("_at")))
    return (inside.join(carried, F.col(key).eqNullSafe(F.col("_key")) & F.col("_bucket").eqNullSafe(F.col("_at")), "left")
            .withColumn("previous", F.coalesce("_before", "_end"))
            .drop("_bucket", "_before", "_key", "_at", "_end"))


def pairs_within(df: DataFrame, key: str, at: str, span: int) -> DataFrame:
    """Pairs (first, second) of rows of the same key whose numbers `at` lie at most `span` apart.

    `second` has the greater `at`, or an equal one; equal rows also appear the other way round
    and with themselves, so callers add a condition that tells them apart. Every row waits in
    its own bucket of length `span` and the next, where it meets only rows that are near.
    """
    row = F.struct(*df.columns)
    bucket = F.floor(F.col(at) / span) if span else F.col(at)
    first = df.select(F.col(key).alias("_key"), row.alias("first"),
                      F.explode(F.array(bucket, bucket + 1) if span else F.array(bucket)).alias("_bucket"))
    second = df.select(F.col(key).alias("_key"), row.alias("second"), bucket.alias("_bucket"))
    return (first.join(second, ["_key", "_bucket"])
            .where(F.col(f"second.{at}").between(F.col(f"first.{at}"), F.col(f"first.{at}") + span))
            .select("first", "second"))
